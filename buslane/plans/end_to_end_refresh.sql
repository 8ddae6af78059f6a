-- Raw, clean and published rows per table after a full refresh.
SELECT 'routes' AS table_name, (SELECT count(*) FROM raw_routes) AS raw_rows, (SELECT count(*) FROM clean_routes) AS clean_rows,
       (SELECT count(*) FROM published_routes) AS published_rows
UNION ALL
SELECT 'stops' AS table_name, (SELECT count(*) FROM raw_stops) AS raw_rows, (SELECT count(*) FROM clean_stops) AS clean_rows,
       (SELECT count(*) FROM published_stops) AS published_rows
UNION ALL
SELECT 'route_stops' AS table_name, (SELECT count(*) FROM raw_route_stops) AS raw_rows, (SELECT count(*) FROM clean_route_stops) AS clean_rows,
       (SELECT count(*) FROM published_route_stops) AS published_rows
UNION ALL
SELECT 'buses' AS table_name, (SELECT count(*) FROM raw_buses) AS raw_rows, (SELECT count(*) FROM clean_buses) AS clean_rows,
       (SELECT count(*) FROM published_buses) AS published_rows
UNION ALL
SELECT 'trips' AS table_name, (SELECT count(*) FROM raw_trips) AS raw_rows, (SELECT count(*) FROM clean_trips) AS clean_rows,
       (SELECT count(*) FROM published_trips) AS published_rows
UNION ALL
SELECT 'passenger_load' AS table_name, (SELECT count(*) FROM raw_passenger_load) AS raw_rows, (SELECT count(*) FROM clean_passenger_load) AS clean_rows,
       (SELECT count(*) FROM published_passenger_load) AS published_rows
UNION ALL
SELECT 'fuel_expenses' AS table_name, (SELECT count(*) FROM raw_fuel_expenses) AS raw_rows, (SELECT count(*) FROM clean_fuel_expenses) AS clean_rows,
       (SELECT count(*) FROM published_fuel_expenses) AS published_rows
