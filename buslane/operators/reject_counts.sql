-- Rows removed by each reported cleaning rule, counted on the rows reaching the rule.
SELECT 'stops' AS table_name, 'coordinates' AS rule,
       count(*) - count(*) FILTER (WHERE latitude BETWEEN 8.0 AND 14.0 AND longitude BETWEEN 76.0 AND 80.5) AS rows_removed
FROM parsed_stops
UNION ALL
SELECT 'buses', 'capacity', count(*) - count(*) FILTER (WHERE capacity BETWEEN 10 AND 100) FROM parsed_buses
UNION ALL
SELECT 'trips', 'time_format', count(*) - count(*) FILTER (WHERE sched IS NOT NULL AND actual IS NOT NULL) FROM parsed_trips
UNION ALL
SELECT 'passenger_load', 'passenger_count',
       count(*) - count(*) FILTER (WHERE passenger_count BETWEEN 1 AND 100 AND load_id IS NOT NULL AND trip_id IS NOT NULL
                                    AND stop_id IS NOT NULL AND logged_at IS NOT NULL)
FROM parsed_passenger_load
UNION ALL
SELECT 'fuel_expenses', 'fuel_cost',
       count(*) - count(*) FILTER (WHERE fuel_cost > 0 AND expense_id IS NOT NULL AND route_id IS NOT NULL AND date IS NOT NULL)
FROM parsed_fuel_expenses
