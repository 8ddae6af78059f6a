-- Passenger kilometres per route name over the full route length.
SELECT r.route_name, count(*) AS load_rows, CAST(sum(p.passenger_count * r.distance_km) AS BIGINT) AS passenger_km
FROM published_passenger_load p JOIN published_trips t ON p.trip_id = t.trip_id
JOIN published_routes r ON t.route_id = r.route_id GROUP BY r.route_name
