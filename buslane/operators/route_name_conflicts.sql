-- Route names carried by two or more route ids.
SELECT route_name, list_sort(list_distinct(list(route_id))) AS route_ids, list_sort(list_distinct(list(distance_km))) AS distances
FROM published_routes GROUP BY route_name HAVING count(DISTINCT route_id) >= 2
