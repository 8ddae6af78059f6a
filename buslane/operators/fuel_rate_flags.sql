-- Each published bill's cost per route kilometre, flagged outside 2.5 - 4.0.
SELECT expense_id, route_id, rate AS cost_per_km, rate < 2.5 OR rate > 4.0 AS out_of_band
FROM (SELECT f.expense_id, f.route_id,
             CASE WHEN r.distance_km <> 0 THEN CAST(f.fuel_cost AS DOUBLE) / CAST(r.distance_km AS DOUBLE) END AS rate
      FROM published_fuel_expenses f JOIN published_routes r ON f.route_id = r.route_id)
