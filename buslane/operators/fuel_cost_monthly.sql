-- Fuel bills, exact spend and mean bill per route and month.
WITH g AS (
  SELECT route_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS bills,
         CAST(sum(fuel_cost) AS DECIMAL(20,2)) AS total_cost
  FROM published_fuel_expenses GROUP BY 1, 2)
SELECT route_id, month, bills, total_cost,
       CAST(CAST((2 * CAST(total_cost * 100 AS HUGEINT) + bills) // (2 * bills) AS DECIMAL(38,0)) / 100 AS DECIMAL(20,2)) AS avg_cost
FROM g
