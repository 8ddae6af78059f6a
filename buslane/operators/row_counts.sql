-- Rows per clean table and their total.
WITH c AS (
SELECT 'routes' AS table_name, count(*) AS row_count FROM clean_routes
UNION ALL
SELECT 'stops' AS table_name, count(*) AS row_count FROM clean_stops
UNION ALL
SELECT 'route_stops' AS table_name, count(*) AS row_count FROM clean_route_stops
UNION ALL
SELECT 'buses' AS table_name, count(*) AS row_count FROM clean_buses
UNION ALL
SELECT 'trips' AS table_name, count(*) AS row_count FROM clean_trips
UNION ALL
SELECT 'passenger_load' AS table_name, count(*) AS row_count FROM clean_passenger_load
UNION ALL
SELECT 'fuel_expenses' AS table_name, count(*) AS row_count FROM clean_fuel_expenses
)
SELECT table_name, row_count FROM c
UNION ALL
SELECT 'total', CAST(sum(row_count) AS BIGINT) FROM c
