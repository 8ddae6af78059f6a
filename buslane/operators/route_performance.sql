-- Good / Average / Poor per route name and distance from means over head-count rows.
WITH g AS (
  SELECT r.route_name, r.distance_km, CAST(sum(t.delay_minutes) AS HUGEINT) AS d,
         CAST(sum(p.passenger_count) AS HUGEINT) AS ps, CAST(count(*) AS HUGEINT) AS n
  FROM published_trips t JOIN published_routes r ON t.route_id = r.route_id
  JOIN published_passenger_load p ON p.trip_id = t.trip_id
  GROUP BY r.route_name, r.distance_km)
SELECT route_name,
       CAST(sign(d) * ((2 * abs(d) * 10 + n) // (2 * n)) AS DOUBLE) / 10 AS avg_delay,
       CAST((2 * ps * 10 + n) // (2 * n) AS DOUBLE) / 10 AS avg_passengers,
       distance_km,
       CASE WHEN d < 10 * n AND ps > 25 * n THEN 'Good'
            WHEN d > 20 * n OR ps < 20 * n THEN 'Poor' ELSE 'Average' END AS performance_status
FROM g ORDER BY performance_status, avg_delay, route_name, distance_km
