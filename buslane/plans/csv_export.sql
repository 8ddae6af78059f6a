-- Data lines per exported table: the published row counts.
SELECT 'routes' AS table_name, count(*) AS csv_rows FROM published_routes
UNION ALL
SELECT 'stops' AS table_name, count(*) AS csv_rows FROM published_stops
UNION ALL
SELECT 'route_stops' AS table_name, count(*) AS csv_rows FROM published_route_stops
UNION ALL
SELECT 'buses' AS table_name, count(*) AS csv_rows FROM published_buses
UNION ALL
SELECT 'trips' AS table_name, count(*) AS csv_rows FROM published_trips
UNION ALL
SELECT 'passenger_load' AS table_name, count(*) AS csv_rows FROM published_passenger_load
UNION ALL
SELECT 'fuel_expenses' AS table_name, count(*) AS csv_rows FROM published_fuel_expenses
