-- Held-back rows of the publish step per table and first failing reason.
SELECT table_name, reason, count(*) AS row_count FROM (
SELECT 'routes' AS table_name, reason FROM flagged_routes WHERE reason IS NOT NULL
UNION ALL
SELECT 'stops' AS table_name, reason FROM flagged_stops WHERE reason IS NOT NULL
UNION ALL
SELECT 'route_stops' AS table_name, reason FROM flagged_route_stops WHERE reason IS NOT NULL
UNION ALL
SELECT 'buses' AS table_name, reason FROM flagged_buses WHERE reason IS NOT NULL
UNION ALL
SELECT 'trips' AS table_name, reason FROM flagged_trips WHERE reason IS NOT NULL
UNION ALL
SELECT 'passenger_load' AS table_name, reason FROM flagged_passenger_load WHERE reason IS NOT NULL
UNION ALL
SELECT 'fuel_expenses' AS table_name, reason FROM flagged_fuel_expenses WHERE reason IS NOT NULL
) GROUP BY table_name, reason
