-- Fewest routes ridden from stop 1 to each reachable stop. A shortest ride never boards a
-- route twice, so searching as many levels as there are routes is enough.
WITH RECURSIVE served AS (SELECT DISTINCT route_id, stop_id FROM published_route_stops),
levels AS (SELECT count(DISTINCT route_id) AS n FROM served),
hop(stop_id, h) AS (
  SELECT CAST(1 AS BIGINT), 0 WHERE EXISTS (SELECT 1 FROM served WHERE stop_id = 1)
  UNION
  SELECT b.stop_id, hop.h + 1
  FROM hop JOIN served a ON a.stop_id = hop.stop_id JOIN served b ON b.route_id = a.route_id, levels
  WHERE hop.h < levels.n
    AND NOT EXISTS (SELECT 1 FROM hop AS seen WHERE seen.stop_id = b.stop_id AND seen.h <= hop.h)
)
SELECT stop_id, CAST(min(h) AS INTEGER) AS hops FROM hop GROUP BY stop_id
