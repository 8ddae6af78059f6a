-- Clean head counts per route and service day of their published trip.
SELECT t.route_id, CAST(t.scheduled_time AS DATE) AS service_date, count(*) AS load_rows,
       CAST(sum(p.passenger_count) AS DOUBLE) AS passengers, count(DISTINCT p.trip_id) AS trips
FROM clean_passenger_load p JOIN published_trips t ON p.trip_id = t.trip_id
GROUP BY 1, 2
