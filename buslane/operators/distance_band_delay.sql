-- Trips and mean delay per route distance band and time band.
WITH g AS (
  SELECT CASE WHEN r.distance_km > 120 THEN 'long' WHEN r.distance_km > 60 THEN 'medium' ELSE 'short' END AS distance_band,
         CASE WHEN hour(t.scheduled_time) BETWEEN 7 AND 9 OR hour(t.scheduled_time) BETWEEN 17 AND 19 THEN 'peak'
              WHEN hour(t.scheduled_time) BETWEEN 10 AND 16 THEN 'midday' ELSE 'off_peak' END AS time_band,
         count(*) AS n, CAST(sum(t.delay_minutes) AS HUGEINT) AS s
  FROM published_trips t JOIN published_routes r ON t.route_id = r.route_id GROUP BY 1, 2)
SELECT distance_band, time_band, n AS trips, CAST(sign(s) * ((2 * abs(s) * 100 + n) // (2 * n)) AS DOUBLE) / 100 AS avg_delay FROM g
