-- Fuel against flat-fare revenue per route name over every (bill, head count of the same route) pair.
-- The pair join is stated literally; it is quadratic per route and meant for small data folders.
WITH pairs AS (
  SELECT r.route_name, f.fuel_cost, p.passenger_count
  FROM published_fuel_expenses f
  JOIN published_routes r ON f.route_id = r.route_id
  JOIN published_trips t ON t.route_id = r.route_id
  JOIN published_passenger_load p ON p.trip_id = t.trip_id),
g AS (SELECT route_name, CAST(sum(fuel_cost) AS DECIMAL(38,2)) AS total_fuel_cost,
             CAST(sum(passenger_count) AS BIGINT) AS total_passengers
      FROM pairs GROUP BY route_name)
SELECT route_name, total_fuel_cost, total_passengers, total_passengers * 15 AS estimated_revenue,
       CAST(total_passengers * 15 - total_fuel_cost AS DECIMAL(38,2)) AS net_profit
FROM g ORDER BY net_profit DESC, route_name
