-- Head counts larger than the biggest bus of the trip's route.
WITH cap AS (SELECT route_id, max(capacity) AS max_capacity FROM published_buses GROUP BY route_id)
SELECT p.load_id, p.trip_id, t.route_id, p.passenger_count, cap.max_capacity
FROM published_passenger_load p JOIN published_trips t ON p.trip_id = t.trip_id JOIN cap ON cap.route_id = t.route_id
WHERE p.passenger_count > cap.max_capacity
