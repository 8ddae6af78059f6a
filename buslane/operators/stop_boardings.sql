-- Per stop with head counts: rows, passengers and the exact mean.
SELECT p.stop_id, s.stop_name, count(*) AS load_rows, CAST(sum(p.passenger_count) AS BIGINT) AS passengers,
       sum(p.passenger_count) / count(*) AS avg_passengers
FROM published_passenger_load p JOIN published_stops s ON p.stop_id = s.stop_id
GROUP BY p.stop_id, s.stop_name
