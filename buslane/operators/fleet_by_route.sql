-- Per published route: buses, seats, capacity range and sorted distinct bus types.
SELECT r.route_id, r.route_name, count(b.bus_id) AS buses, CAST(coalesce(sum(b.capacity), 0) AS BIGINT) AS total_seats,
       min(b.capacity) AS min_capacity, max(b.capacity) AS max_capacity,
       coalesce(list_sort(list_distinct(list(b.bus_type))), []) AS bus_types
FROM published_routes r LEFT JOIN published_buses b ON b.route_id = r.route_id
GROUP BY r.route_id, r.route_name
