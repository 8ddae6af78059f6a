-- The current trips table: per trip_id the latest clean report (ties: later actual, scheduled, delay, route; null lowest).
SELECT trip_id, route_id, scheduled_time, actual_time, delay_minutes, logged_at FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY logged_at DESC, actual_time DESC, scheduled_time DESC,
                                 delay_minutes DESC, route_id DESC NULLS LAST) AS rk
  FROM clean_trips)
WHERE rk = 1
