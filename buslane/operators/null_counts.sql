-- Missing values per column of each delivered table, zeros included.
SELECT 'routes' AS table_name, 'route_id' AS column_name, count(*) - count(route_id) AS null_count FROM raw_routes
UNION ALL
SELECT 'routes' AS table_name, 'route_name' AS column_name, count(*) - count(route_name) AS null_count FROM raw_routes
UNION ALL
SELECT 'routes' AS table_name, 'start_stop' AS column_name, count(*) - count(start_stop) AS null_count FROM raw_routes
UNION ALL
SELECT 'routes' AS table_name, 'end_stop' AS column_name, count(*) - count(end_stop) AS null_count FROM raw_routes
UNION ALL
SELECT 'routes' AS table_name, 'distance_km' AS column_name, count(*) - count(distance_km) AS null_count FROM raw_routes
UNION ALL
SELECT 'stops' AS table_name, 'stop_id' AS column_name, count(*) - count(stop_id) AS null_count FROM raw_stops
UNION ALL
SELECT 'stops' AS table_name, 'stop_name' AS column_name, count(*) - count(stop_name) AS null_count FROM raw_stops
UNION ALL
SELECT 'stops' AS table_name, 'latitude' AS column_name, count(*) - count(latitude) AS null_count FROM raw_stops
UNION ALL
SELECT 'stops' AS table_name, 'longitude' AS column_name, count(*) - count(longitude) AS null_count FROM raw_stops
UNION ALL
SELECT 'route_stops' AS table_name, 'id' AS column_name, count(*) - count(id) AS null_count FROM raw_route_stops
UNION ALL
SELECT 'route_stops' AS table_name, 'route_id' AS column_name, count(*) - count(route_id) AS null_count FROM raw_route_stops
UNION ALL
SELECT 'route_stops' AS table_name, 'stop_id' AS column_name, count(*) - count(stop_id) AS null_count FROM raw_route_stops
UNION ALL
SELECT 'route_stops' AS table_name, 'stop_order' AS column_name, count(*) - count(stop_order) AS null_count FROM raw_route_stops
UNION ALL
SELECT 'buses' AS table_name, 'bus_id' AS column_name, count(*) - count(bus_id) AS null_count FROM raw_buses
UNION ALL
SELECT 'buses' AS table_name, 'bus_type' AS column_name, count(*) - count(bus_type) AS null_count FROM raw_buses
UNION ALL
SELECT 'buses' AS table_name, 'capacity' AS column_name, count(*) - count(capacity) AS null_count FROM raw_buses
UNION ALL
SELECT 'buses' AS table_name, 'route_id' AS column_name, count(*) - count(route_id) AS null_count FROM raw_buses
UNION ALL
SELECT 'trips' AS table_name, 'trip_id' AS column_name, count(*) - count(trip_id) AS null_count FROM raw_trips
UNION ALL
SELECT 'trips' AS table_name, 'route_id' AS column_name, count(*) - count(route_id) AS null_count FROM raw_trips
UNION ALL
SELECT 'trips' AS table_name, 'scheduled_time' AS column_name, count(*) - count(scheduled_time) AS null_count FROM raw_trips
UNION ALL
SELECT 'trips' AS table_name, 'actual_time' AS column_name, count(*) - count(actual_time) AS null_count FROM raw_trips
UNION ALL
SELECT 'trips' AS table_name, 'delay_minutes' AS column_name, count(*) - count(delay_minutes) AS null_count FROM raw_trips
UNION ALL
SELECT 'trips' AS table_name, 'logged_at' AS column_name, count(*) - count(logged_at) AS null_count FROM raw_trips
UNION ALL
SELECT 'passenger_load' AS table_name, 'load_id' AS column_name, count(*) - count(load_id) AS null_count FROM raw_passenger_load
UNION ALL
SELECT 'passenger_load' AS table_name, 'trip_id' AS column_name, count(*) - count(trip_id) AS null_count FROM raw_passenger_load
UNION ALL
SELECT 'passenger_load' AS table_name, 'stop_id' AS column_name, count(*) - count(stop_id) AS null_count FROM raw_passenger_load
UNION ALL
SELECT 'passenger_load' AS table_name, 'passenger_count' AS column_name, count(*) - count(passenger_count) AS null_count FROM raw_passenger_load
UNION ALL
SELECT 'passenger_load' AS table_name, 'logged_at' AS column_name, count(*) - count(logged_at) AS null_count FROM raw_passenger_load
UNION ALL
SELECT 'fuel_expenses' AS table_name, 'expense_id' AS column_name, count(*) - count(expense_id) AS null_count FROM raw_fuel_expenses
UNION ALL
SELECT 'fuel_expenses' AS table_name, 'route_id' AS column_name, count(*) - count(route_id) AS null_count FROM raw_fuel_expenses
UNION ALL
SELECT 'fuel_expenses' AS table_name, 'fuel_cost' AS column_name, count(*) - count(fuel_cost) AS null_count FROM raw_fuel_expenses
UNION ALL
SELECT 'fuel_expenses' AS table_name, 'date' AS column_name, count(*) - count(date) AS null_count FROM raw_fuel_expenses
