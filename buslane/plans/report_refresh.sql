-- Rows stored per report: at most ten for the ranked reports, one per group for the others.
SELECT 'delayed_routes' AS report_name, least(10, count(DISTINCT r.route_name)) AS row_count
FROM published_trips t JOIN published_routes r ON t.route_id = r.route_id
UNION ALL
SELECT 'underutilized_routes', least(10, count(*)) FROM (
  SELECT DISTINCT r.route_name, b.capacity
  FROM published_passenger_load p JOIN published_trips t ON p.trip_id = t.trip_id
  JOIN published_routes r ON t.route_id = r.route_id JOIN published_buses b ON b.route_id = r.route_id)
UNION ALL
SELECT 'peak_hours', least(10, count(DISTINCT hour(t.scheduled_time)))
FROM published_trips t JOIN published_passenger_load p ON t.trip_id = p.trip_id
UNION ALL
SELECT 'route_profit', count(DISTINCT r.route_name)
FROM published_routes r
WHERE EXISTS (SELECT 1 FROM published_fuel_expenses f WHERE f.route_id = r.route_id)
  AND EXISTS (SELECT 1 FROM published_trips t JOIN published_passenger_load p ON p.trip_id = t.trip_id
              WHERE t.route_id = r.route_id)
UNION ALL
SELECT 'route_performance', count(*) FROM (
  SELECT DISTINCT r.route_name, r.distance_km
  FROM published_trips t JOIN published_routes r ON t.route_id = r.route_id
  JOIN published_passenger_load p ON p.trip_id = t.trip_id)
UNION ALL
SELECT 'hub_coverage', count(DISTINCT start_stop) FROM published_routes
