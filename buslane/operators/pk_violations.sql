-- Key values found in more than one row of a clean table.
SELECT 'routes' AS table_name, route_id AS key_value, count(*) AS copies FROM clean_routes GROUP BY route_id HAVING count(*) > 1
UNION ALL
SELECT 'stops' AS table_name, stop_id AS key_value, count(*) AS copies FROM clean_stops GROUP BY stop_id HAVING count(*) > 1
UNION ALL
SELECT 'route_stops' AS table_name, id AS key_value, count(*) AS copies FROM clean_route_stops GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'buses' AS table_name, bus_id AS key_value, count(*) AS copies FROM clean_buses GROUP BY bus_id HAVING count(*) > 1
UNION ALL
SELECT 'trips' AS table_name, trip_id AS key_value, count(*) AS copies FROM clean_trips GROUP BY trip_id HAVING count(*) > 1
UNION ALL
SELECT 'passenger_load' AS table_name, load_id AS key_value, count(*) AS copies FROM clean_passenger_load GROUP BY load_id HAVING count(*) > 1
UNION ALL
SELECT 'fuel_expenses' AS table_name, expense_id AS key_value, count(*) AS copies FROM clean_fuel_expenses GROUP BY expense_id HAVING count(*) > 1
