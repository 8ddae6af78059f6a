-- Values of the clean tables breaking the typed schema, by table, column and rule.
SELECT * FROM (
SELECT 'routes' AS table_name, 'route_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE route_id IS NULL) AS row_count FROM clean_routes
UNION ALL
SELECT 'routes' AS table_name, 'route_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE route_name IS NULL) AS row_count FROM clean_routes
UNION ALL
SELECT 'routes' AS table_name, 'start_stop' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE start_stop IS NULL) AS row_count FROM clean_routes
UNION ALL
SELECT 'routes' AS table_name, 'end_stop' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE end_stop IS NULL) AS row_count FROM clean_routes
UNION ALL
SELECT 'routes' AS table_name, 'distance_km' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE distance_km IS NULL) AS row_count FROM clean_routes
UNION ALL
SELECT 'routes', 'route_name', 'too_long', count(*) FILTER (WHERE length(route_name) > 100) FROM clean_routes
UNION ALL
SELECT 'routes', 'start_stop', 'too_long', count(*) FILTER (WHERE length(start_stop) > 100) FROM clean_routes
UNION ALL
SELECT 'routes', 'end_stop', 'too_long', count(*) FILTER (WHERE length(end_stop) > 100) FROM clean_routes
UNION ALL
SELECT 'routes', 'distance_km', 'out_of_range', count(*) FILTER (WHERE round(distance_km) < -2147483648 OR round(distance_km) > 2147483647) FROM clean_routes
UNION ALL
SELECT 'stops' AS table_name, 'stop_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE stop_id IS NULL) AS row_count FROM clean_stops
UNION ALL
SELECT 'stops' AS table_name, 'stop_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE stop_name IS NULL) AS row_count FROM clean_stops
UNION ALL
SELECT 'stops' AS table_name, 'latitude' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE latitude IS NULL) AS row_count FROM clean_stops
UNION ALL
SELECT 'stops' AS table_name, 'longitude' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE longitude IS NULL) AS row_count FROM clean_stops
UNION ALL
SELECT 'stops', 'stop_name', 'too_long', count(*) FILTER (WHERE length(stop_name) > 100) FROM clean_stops
UNION ALL
SELECT 'stops', 'latitude', 'out_of_range', count(*) FILTER (WHERE latitude IS NOT NULL AND TRY_CAST(latitude AS DECIMAL(9,6)) IS NULL) FROM clean_stops
UNION ALL
SELECT 'stops', 'longitude', 'out_of_range', count(*) FILTER (WHERE longitude IS NOT NULL AND TRY_CAST(longitude AS DECIMAL(9,6)) IS NULL) FROM clean_stops
UNION ALL
SELECT 'route_stops' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE id IS NULL) AS row_count FROM clean_route_stops
UNION ALL
SELECT 'route_stops' AS table_name, 'route_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE route_id IS NULL) AS row_count FROM clean_route_stops
UNION ALL
SELECT 'route_stops' AS table_name, 'stop_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE stop_id IS NULL) AS row_count FROM clean_route_stops
UNION ALL
SELECT 'route_stops' AS table_name, 'stop_order' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE stop_order IS NULL) AS row_count FROM clean_route_stops
UNION ALL
SELECT 'route_stops', 'stop_order', 'out_of_range', count(*) FILTER (WHERE round(stop_order) < -2147483648 OR round(stop_order) > 2147483647) FROM clean_route_stops
UNION ALL
SELECT 'buses' AS table_name, 'bus_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE bus_id IS NULL) AS row_count FROM clean_buses
UNION ALL
SELECT 'buses' AS table_name, 'bus_type' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE bus_type IS NULL) AS row_count FROM clean_buses
UNION ALL
SELECT 'buses' AS table_name, 'capacity' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE capacity IS NULL) AS row_count FROM clean_buses
UNION ALL
SELECT 'buses' AS table_name, 'route_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE route_id IS NULL) AS row_count FROM clean_buses
UNION ALL
SELECT 'buses', 'bus_type', 'too_long', count(*) FILTER (WHERE length(bus_type) > 50) FROM clean_buses
UNION ALL
SELECT 'buses', 'capacity', 'out_of_range', count(*) FILTER (WHERE round(capacity) < -2147483648 OR round(capacity) > 2147483647) FROM clean_buses
UNION ALL
SELECT 'trips' AS table_name, 'trip_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE trip_id IS NULL) AS row_count FROM clean_trips
UNION ALL
SELECT 'trips' AS table_name, 'route_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE route_id IS NULL) AS row_count FROM clean_trips
UNION ALL
SELECT 'trips' AS table_name, 'scheduled_time' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE scheduled_time IS NULL) AS row_count FROM clean_trips
UNION ALL
SELECT 'trips' AS table_name, 'actual_time' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE actual_time IS NULL) AS row_count FROM clean_trips
UNION ALL
SELECT 'trips' AS table_name, 'delay_minutes' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE delay_minutes IS NULL) AS row_count FROM clean_trips
UNION ALL
SELECT 'trips' AS table_name, 'logged_at' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE logged_at IS NULL) AS row_count FROM clean_trips
UNION ALL
SELECT 'passenger_load' AS table_name, 'load_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE load_id IS NULL) AS row_count FROM clean_passenger_load
UNION ALL
SELECT 'passenger_load' AS table_name, 'trip_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE trip_id IS NULL) AS row_count FROM clean_passenger_load
UNION ALL
SELECT 'passenger_load' AS table_name, 'stop_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE stop_id IS NULL) AS row_count FROM clean_passenger_load
UNION ALL
SELECT 'passenger_load' AS table_name, 'passenger_count' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE passenger_count IS NULL) AS row_count FROM clean_passenger_load
UNION ALL
SELECT 'passenger_load' AS table_name, 'logged_at' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE logged_at IS NULL) AS row_count FROM clean_passenger_load
UNION ALL
SELECT 'passenger_load', 'passenger_count', 'out_of_range', count(*) FILTER (WHERE round(passenger_count) < -2147483648 OR round(passenger_count) > 2147483647) FROM clean_passenger_load
UNION ALL
SELECT 'fuel_expenses' AS table_name, 'expense_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE expense_id IS NULL) AS row_count FROM clean_fuel_expenses
UNION ALL
SELECT 'fuel_expenses' AS table_name, 'route_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE route_id IS NULL) AS row_count FROM clean_fuel_expenses
UNION ALL
SELECT 'fuel_expenses' AS table_name, 'fuel_cost' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE fuel_cost IS NULL) AS row_count FROM clean_fuel_expenses
UNION ALL
SELECT 'fuel_expenses' AS table_name, 'date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE date IS NULL) AS row_count FROM clean_fuel_expenses
UNION ALL
SELECT 'fuel_expenses', 'fuel_cost', 'out_of_range', count(*) FILTER (WHERE fuel_cost IS NOT NULL AND TRY_CAST(fuel_cost AS DECIMAL(10,2)) IS NULL) FROM clean_fuel_expenses
) WHERE row_count > 0
