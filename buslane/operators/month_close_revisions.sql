-- Trips and mean delay per route and month as known at the month's close, and as known at the end.
WITH closes AS (
  SELECT DISTINCT date_trunc('month', scheduled_time) AS month FROM clean_trips
),
at_close AS (
  SELECT t.*, c.month FROM closes c JOIN clean_trips t ON t.logged_at < c.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY c.month, t.trip_id ORDER BY t.logged_at DESC, t.actual_time DESC, t.scheduled_time DESC,
                               t.delay_minutes DESC, t.route_id DESC NULLS LAST) = 1
),
final AS (
  SELECT *, date_trunc('month', scheduled_time) AS month FROM clean_trips
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY logged_at DESC, actual_time DESC, scheduled_time DESC,
                               delay_minutes DESC, route_id DESC NULLS LAST) = 1
),
states AS (
  SELECT route_id, month, delay_minutes, 1 AS closed FROM at_close WHERE date_trunc('month', scheduled_time) = month
  UNION ALL
  SELECT route_id, month, delay_minutes, 0 AS closed FROM final
)
SELECT route_id, month::DATE AS month,
       count(*) FILTER (closed = 1) AS trips_at_close, avg(delay_minutes) FILTER (closed = 1) AS avg_delay_at_close,
       count(*) FILTER (closed = 0) AS trips_final, avg(delay_minutes) FILTER (closed = 0) AS avg_delay_final
FROM states GROUP BY route_id, month
