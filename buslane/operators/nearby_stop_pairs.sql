-- Every pair of different stops within 200 m, compared pair by pair (quadratic; for small data folders).
WITH s AS (SELECT stop_id, stop_name, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon FROM published_stops),
p AS (
  SELECT a.stop_id AS stop_id_a, b.stop_id AS stop_id_b,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) AS distance_km,
         lower(a.stop_name) = lower(b.stop_name) AS same_name
  FROM s a JOIN s b ON a.stop_id < b.stop_id)
SELECT * FROM p WHERE distance_km <= 0.2
