-- Raw rows, surplus copies and clean rows per table.
SELECT 'routes' AS table_name, (SELECT count(*) FROM raw_routes) AS raw_rows,
       (SELECT count(*) FROM raw_routes) - (SELECT count(*) FROM distinct_routes) AS duplicate_rows,
       (SELECT count(*) FROM clean_routes) AS clean_rows
UNION ALL
SELECT 'stops' AS table_name, (SELECT count(*) FROM raw_stops) AS raw_rows,
       (SELECT count(*) FROM raw_stops) - (SELECT count(*) FROM distinct_stops) AS duplicate_rows,
       (SELECT count(*) FROM clean_stops) AS clean_rows
UNION ALL
SELECT 'route_stops' AS table_name, (SELECT count(*) FROM raw_route_stops) AS raw_rows,
       (SELECT count(*) FROM raw_route_stops) - (SELECT count(*) FROM distinct_route_stops) AS duplicate_rows,
       (SELECT count(*) FROM clean_route_stops) AS clean_rows
UNION ALL
SELECT 'buses' AS table_name, (SELECT count(*) FROM raw_buses) AS raw_rows,
       (SELECT count(*) FROM raw_buses) - (SELECT count(*) FROM distinct_buses) AS duplicate_rows,
       (SELECT count(*) FROM clean_buses) AS clean_rows
UNION ALL
SELECT 'trips' AS table_name, (SELECT count(*) FROM raw_trips) AS raw_rows,
       (SELECT count(*) FROM raw_trips) - (SELECT count(*) FROM distinct_trips) AS duplicate_rows,
       (SELECT count(*) FROM clean_trips) AS clean_rows
UNION ALL
SELECT 'passenger_load' AS table_name, (SELECT count(*) FROM raw_passenger_load) AS raw_rows,
       (SELECT count(*) FROM raw_passenger_load) - (SELECT count(*) FROM distinct_passenger_load) AS duplicate_rows,
       (SELECT count(*) FROM clean_passenger_load) AS clean_rows
UNION ALL
SELECT 'fuel_expenses' AS table_name, (SELECT count(*) FROM raw_fuel_expenses) AS raw_rows,
       (SELECT count(*) FROM raw_fuel_expenses) - (SELECT count(*) FROM distinct_fuel_expenses) AS duplicate_rows,
       (SELECT count(*) FROM clean_fuel_expenses) AS clean_rows
