-- Per route: stop rows, highest order, whether orders are exactly 1..n, and repeated stops.
WITH rep AS (
  SELECT route_id, count(*) FILTER (WHERE n > 1) AS repeated_stops
  FROM (SELECT route_id, stop_id, count(*) AS n FROM published_route_stops GROUP BY 1, 2) GROUP BY route_id)
SELECT g.route_id, g.stops, g.max_order,
       g.distinct_orders = g.stops AND g.min_order = 1 AND g.max_order = g.stops AS contiguous, rep.repeated_stops
FROM (SELECT route_id, count(*) AS stops, max(stop_order) AS max_order, min(stop_order) AS min_order,
             count(DISTINCT stop_order) AS distinct_orders FROM published_route_stops GROUP BY route_id) g
JOIN rep ON rep.route_id = g.route_id
