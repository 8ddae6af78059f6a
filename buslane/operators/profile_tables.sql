-- Rows, columns, null cells and surplus copies of each delivered table.
SELECT 'routes' AS table_name, count(*) AS row_count, 5 AS column_count,
       CAST((count(*) - count(route_id)) + (count(*) - count(route_name)) + (count(*) - count(start_stop)) + (count(*) - count(end_stop)) + (count(*) - count(distance_km)) AS BIGINT) AS null_cells,
       count(*) - (SELECT count(*) FROM distinct_routes) AS duplicate_rows
FROM raw_routes
UNION ALL
SELECT 'stops' AS table_name, count(*) AS row_count, 4 AS column_count,
       CAST((count(*) - count(stop_id)) + (count(*) - count(stop_name)) + (count(*) - count(latitude)) + (count(*) - count(longitude)) AS BIGINT) AS null_cells,
       count(*) - (SELECT count(*) FROM distinct_stops) AS duplicate_rows
FROM raw_stops
UNION ALL
SELECT 'route_stops' AS table_name, count(*) AS row_count, 4 AS column_count,
       CAST((count(*) - count(id)) + (count(*) - count(route_id)) + (count(*) - count(stop_id)) + (count(*) - count(stop_order)) AS BIGINT) AS null_cells,
       count(*) - (SELECT count(*) FROM distinct_route_stops) AS duplicate_rows
FROM raw_route_stops
UNION ALL
SELECT 'buses' AS table_name, count(*) AS row_count, 4 AS column_count,
       CAST((count(*) - count(bus_id)) + (count(*) - count(bus_type)) + (count(*) - count(capacity)) + (count(*) - count(route_id)) AS BIGINT) AS null_cells,
       count(*) - (SELECT count(*) FROM distinct_buses) AS duplicate_rows
FROM raw_buses
UNION ALL
SELECT 'trips' AS table_name, count(*) AS row_count, 6 AS column_count,
       CAST((count(*) - count(trip_id)) + (count(*) - count(route_id)) + (count(*) - count(scheduled_time)) + (count(*) - count(actual_time)) + (count(*) - count(delay_minutes)) + (count(*) - count(logged_at)) AS BIGINT) AS null_cells,
       count(*) - (SELECT count(*) FROM distinct_trips) AS duplicate_rows
FROM raw_trips
UNION ALL
SELECT 'passenger_load' AS table_name, count(*) AS row_count, 5 AS column_count,
       CAST((count(*) - count(load_id)) + (count(*) - count(trip_id)) + (count(*) - count(stop_id)) + (count(*) - count(passenger_count)) + (count(*) - count(logged_at)) AS BIGINT) AS null_cells,
       count(*) - (SELECT count(*) FROM distinct_passenger_load) AS duplicate_rows
FROM raw_passenger_load
UNION ALL
SELECT 'fuel_expenses' AS table_name, count(*) AS row_count, 4 AS column_count,
       CAST((count(*) - count(expense_id)) + (count(*) - count(route_id)) + (count(*) - count(fuel_cost)) + (count(*) - count(date)) AS BIGINT) AS null_cells,
       count(*) - (SELECT count(*) FROM distinct_fuel_expenses) AS duplicate_rows
FROM raw_fuel_expenses
