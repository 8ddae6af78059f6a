-- Great-circle length of each route through its stops in order, against the stated distance.
WITH l AS (
  SELECT rs.route_id, CAST(s.latitude AS DOUBLE) AS lat, CAST(s.longitude AS DOUBLE) AS lon,
         lag(CAST(s.latitude AS DOUBLE)) OVER w AS plat, lag(CAST(s.longitude AS DOUBLE)) OVER w AS plon
  FROM published_route_stops rs JOIN published_stops s ON s.stop_id = rs.stop_id
  WINDOW w AS (PARTITION BY rs.route_id ORDER BY rs.stop_order, rs.id)),
legs AS (
  SELECT route_id,
         CASE WHEN plat IS NOT NULL THEN 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(lat) - radians(plat)) / 2), 2)
           + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(plon)) / 2), 2)))) END AS leg
  FROM l),
g AS (SELECT route_id, count(*) AS stops, coalesce(sum(leg), 0.0) AS path_km FROM legs GROUP BY route_id HAVING count(*) >= 2)
SELECT g.route_id, g.stops, g.path_km, r.distance_km,
       CASE WHEN g.path_km <> 0 THEN r.distance_km / g.path_km END AS ratio
FROM g JOIN published_routes r ON r.route_id = g.route_id
