-- Trips that ran at most two minutes from an earlier-reported trip of their route, each by its first timely report.
WITH first_reports AS (
  SELECT * FROM clean_trips
  WHERE route_id IS NOT NULL AND logged_at <= actual_time + INTERVAL 24 HOURS
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY logged_at, actual_time, route_id) = 1
)
SELECT b.trip_id, b.route_id, b.actual_time, a.trip_id AS other_trip_id,
       abs(date_diff('second', a.actual_time, b.actual_time)) AS gap_seconds
FROM first_reports b JOIN first_reports a
  ON a.route_id = b.route_id AND (a.logged_at, a.trip_id) < (b.logged_at, b.trip_id)
 AND a.actual_time BETWEEN b.actual_time - INTERVAL 2 MINUTES AND b.actual_time + INTERVAL 2 MINUTES
QUALIFY row_number() OVER (PARTITION BY b.trip_id ORDER BY gap_seconds, a.trip_id) = 1
