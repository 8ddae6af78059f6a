-- Runs of consecutive service days with a mean delay above 20 minutes, per route.
WITH days AS (
  SELECT route_id, CAST(scheduled_time AS DATE) AS day, count(*) AS n, sum(delay_minutes) AS s
  FROM published_trips GROUP BY ALL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY day)
          - row_number() OVER (PARTITION BY route_id, s > 20 * n ORDER BY day) AS run
  FROM days)
SELECT route_id, min(day) AS first_day, max(day) AS last_day, count(*) AS service_days,
       CAST(sum(n) AS BIGINT) AS trips, CAST(sum(s) AS DOUBLE) / sum(n) AS avg_delay
FROM numbered WHERE s > 20 * n GROUP BY route_id, run
