-- Fuel spend per passenger per route name, each bill and head count counted once.
WITH fuel AS (
  SELECT r.route_name, sum(f.fuel_cost) AS fuel FROM published_fuel_expenses f
  JOIN published_routes r ON f.route_id = r.route_id GROUP BY r.route_name),
pax AS (
  SELECT r.route_name, sum(p.passenger_count) AS passengers FROM published_passenger_load p
  JOIN published_trips t ON p.trip_id = t.trip_id JOIN published_routes r ON t.route_id = r.route_id GROUP BY r.route_name)
SELECT fuel.route_name, CAST(fuel.fuel AS DECIMAL(38,2)) AS total_fuel_cost, CAST(pax.passengers AS BIGINT) AS total_passengers,
       CASE WHEN pax.passengers <> 0 THEN CAST(fuel.fuel AS DOUBLE) / pax.passengers END AS fuel_per_passenger
FROM fuel JOIN pax ON fuel.route_name = pax.route_name
