-- Fuel against flat-fare revenue per route name, each bill and each head count counted once.
WITH fuel AS (
  SELECT r.route_name, sum(f.fuel_cost) AS fuel, count(*) AS bills
  FROM published_fuel_expenses f JOIN published_routes r ON f.route_id = r.route_id GROUP BY r.route_name),
pax AS (
  SELECT r.route_name, sum(p.passenger_count) AS passengers, count(*) AS loads
  FROM published_passenger_load p JOIN published_trips t ON p.trip_id = t.trip_id
  JOIN published_routes r ON t.route_id = r.route_id GROUP BY r.route_name)
SELECT fuel.route_name, CAST(fuel.fuel AS DECIMAL(38,2)) AS total_fuel_cost,
       CAST(pax.passengers AS BIGINT) AS total_passengers, CAST(pax.passengers * 15 AS BIGINT) AS estimated_revenue,
       CAST(pax.passengers * 15 - fuel.fuel AS DECIMAL(38,2)) AS net_profit
FROM fuel JOIN pax ON fuel.route_name = pax.route_name
ORDER BY net_profit DESC, route_name
