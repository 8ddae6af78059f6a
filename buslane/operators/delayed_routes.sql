-- Ten route names with the highest mean trip delay, rounded half away from zero on the exact fraction.
WITH g AS (
  SELECT r.route_name, CAST(sum(t.delay_minutes) AS HUGEINT) AS s, max(t.delay_minutes) AS max_delay, count(*) AS n
  FROM published_trips t JOIN published_routes r ON t.route_id = r.route_id
  GROUP BY r.route_name)
SELECT route_name,
       CAST(sign(s) * ((2 * abs(s) * 100 + n) // (2 * n)) AS DOUBLE) / 100 AS avg_delay,
       max_delay, CAST(n AS BIGINT) AS total_trips
FROM g ORDER BY avg_delay DESC, route_name LIMIT 10
