-- Mean head count by the stop's position on the trip's route.
SELECT rs.stop_order, count(*) AS load_rows, sum(p.passenger_count) / count(*) AS avg_passengers
FROM published_passenger_load p JOIN published_trips t ON p.trip_id = t.trip_id
JOIN published_route_stops rs ON rs.route_id = t.route_id AND rs.stop_id = p.stop_id
GROUP BY rs.stop_order
