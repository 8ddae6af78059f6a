-- Delay per route and clock hour of scheduled time, leaving out trips scheduled more than
-- 30 days before the latest scheduled time among trips logged strictly earlier.
WITH m AS (
  SELECT *, max(scheduled_time) OVER (ORDER BY logged_at RANGE BETWEEN UNBOUNDED PRECEDING
                                      AND INTERVAL 1 MICROSECOND PRECEDING) AS highest
  FROM clean_trips),
kept AS (SELECT * FROM m WHERE highest IS NULL OR scheduled_time >= highest - INTERVAL 30 DAY)
SELECT route_id, date_trunc('hour', scheduled_time) AS window_start, count(*) AS trips,
       avg(delay_minutes) AS avg_delay, max(delay_minutes) AS max_delay
FROM kept GROUP BY 1, 2
