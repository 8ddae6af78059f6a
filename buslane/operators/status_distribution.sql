-- Route names per grade and the grade's share of all names.
WITH g AS (
  SELECT r.route_name, CAST(sum(t.delay_minutes) AS HUGEINT) AS d,
         CAST(sum(p.passenger_count) AS HUGEINT) AS ps, CAST(count(*) AS HUGEINT) AS n
  FROM published_trips t JOIN published_routes r ON t.route_id = r.route_id
  JOIN published_passenger_load p ON p.trip_id = t.trip_id
  GROUP BY r.route_name),
s AS (SELECT CASE WHEN d < 10 * n AND ps > 25 * n THEN 'Good'
                  WHEN d > 20 * n OR ps < 20 * n THEN 'Poor' ELSE 'Average' END AS performance_status FROM g),
c AS (SELECT performance_status, count(*) AS route_count FROM s GROUP BY 1)
SELECT performance_status, route_count,
       CAST((2 * route_count * 100 * 10 + tot) // (2 * tot) AS DOUBLE) / 10 AS share_pct
FROM (SELECT *, sum(route_count) OVER () AS tot FROM c)
ORDER BY performance_status
