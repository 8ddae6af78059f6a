-- Share of each route name's trips at most five minutes late.
WITH g AS (
  SELECT r.route_name, count(*) AS trips, count(*) FILTER (WHERE t.delay_minutes <= 5) AS on_time
  FROM published_trips t JOIN published_routes r ON t.route_id = r.route_id GROUP BY r.route_name)
SELECT route_name, trips, on_time, CAST((2 * on_time * 100 * 10 + trips) // (2 * trips) AS DOUBLE) / 10 AS on_time_pct FROM g
