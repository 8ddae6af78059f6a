-- Connected parts of the stop network: each stop with every stop it reaches through stops
-- adjacent on a route (transitive closure), the smallest of them naming the part.
WITH RECURSIVE ordered AS (
  SELECT stop_id, lag(stop_id) OVER (PARTITION BY route_id ORDER BY stop_order, id) AS prev
  FROM published_route_stops),
edges AS (
  SELECT stop_id AS a, prev AS b FROM ordered WHERE prev IS NOT NULL AND prev <> stop_id
  UNION SELECT prev, stop_id FROM ordered WHERE prev IS NOT NULL AND prev <> stop_id),
nodes AS (SELECT DISTINCT stop_id AS node FROM published_route_stops),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT reach.node, edges.b FROM reach JOIN edges ON edges.a = reach.other
),
comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT node AS stop_id, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
