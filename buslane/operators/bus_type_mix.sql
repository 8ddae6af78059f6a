-- Buses per type and each type's share of the fleet.
WITH c AS (SELECT bus_type, count(*) AS buses FROM published_buses GROUP BY bus_type),
t AS (SELECT *, sum(buses) OVER () AS total FROM c)
SELECT bus_type, buses, CAST((2 * buses * 100 * 10 + total) // (2 * total) AS DOUBLE) / 10 AS share_pct FROM t
