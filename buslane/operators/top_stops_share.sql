-- Stops holding at least one percent of all head counts, with their share in percent.
WITH c AS (SELECT stop_id, count(*) AS n FROM published_passenger_load GROUP BY stop_id),
t AS (SELECT *, sum(n) OVER () AS total FROM c)
SELECT stop_id, n * 100.0 / total AS share_pct FROM t WHERE n >= total * 0.01
