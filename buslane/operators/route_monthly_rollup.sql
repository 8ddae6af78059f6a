-- Trips and mean delay per route name and month, per name, and in total.
WITH g AS (
  SELECT r.route_name, CAST(date_trunc('month', t.scheduled_time) AS DATE) AS month,
         count(*) AS n, CAST(sum(t.delay_minutes) AS HUGEINT) AS s
  FROM published_trips t JOIN published_routes r ON t.route_id = r.route_id
  GROUP BY ROLLUP (r.route_name, CAST(date_trunc('month', t.scheduled_time) AS DATE)))
SELECT route_name, month, n AS trips, CAST(sign(s) * ((2 * abs(s) * 100 + n) // (2 * n)) AS DOUBLE) / 100 AS avg_delay FROM g
