-- Fuel bills more than three population standard deviations above their route's mean cost.
WITH s AS (SELECT route_id, avg(CAST(fuel_cost AS DOUBLE)) AS m, stddev_pop(CAST(fuel_cost AS DOUBLE)) AS sd
           FROM published_fuel_expenses GROUP BY route_id)
SELECT f.expense_id, f.route_id, f.fuel_cost, s.m AS route_mean, (CAST(f.fuel_cost AS DOUBLE) - s.m) / s.sd AS z
FROM published_fuel_expenses f JOIN s ON f.route_id = s.route_id
WHERE s.sd > 0 AND CAST(f.fuel_cost AS DOUBLE) > s.m + 3 * s.sd
