-- Clean rows whose reference has no parent row, per reference.
SELECT 'route_stops' AS child_table, 'route_id' AS child_column, 'routes' AS parent_table, count(*) AS orphan_rows
FROM clean_route_stops c WHERE c.route_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_routes p WHERE p.route_id = c.route_id)
UNION ALL
SELECT 'buses' AS child_table, 'route_id' AS child_column, 'routes' AS parent_table, count(*) AS orphan_rows
FROM clean_buses c WHERE c.route_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_routes p WHERE p.route_id = c.route_id)
UNION ALL
SELECT 'trips' AS child_table, 'route_id' AS child_column, 'routes' AS parent_table, count(*) AS orphan_rows
FROM clean_trips c WHERE c.route_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_routes p WHERE p.route_id = c.route_id)
UNION ALL
SELECT 'fuel_expenses' AS child_table, 'route_id' AS child_column, 'routes' AS parent_table, count(*) AS orphan_rows
FROM clean_fuel_expenses c WHERE c.route_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_routes p WHERE p.route_id = c.route_id)
UNION ALL
SELECT 'route_stops' AS child_table, 'stop_id' AS child_column, 'stops' AS parent_table, count(*) AS orphan_rows
FROM clean_route_stops c WHERE c.stop_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_stops p WHERE p.stop_id = c.stop_id)
UNION ALL
SELECT 'passenger_load' AS child_table, 'stop_id' AS child_column, 'stops' AS parent_table, count(*) AS orphan_rows
FROM clean_passenger_load c WHERE c.stop_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_stops p WHERE p.stop_id = c.stop_id)
UNION ALL
SELECT 'passenger_load' AS child_table, 'trip_id' AS child_column, 'trips' AS parent_table, count(*) AS orphan_rows
FROM clean_passenger_load c WHERE c.trip_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_trips p WHERE p.trip_id = c.trip_id)
