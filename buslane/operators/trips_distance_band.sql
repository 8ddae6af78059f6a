-- Each published trip with its route's distance and distance band.
SELECT t.trip_id, r.distance_km,
       CASE WHEN r.distance_km > 120 THEN 'long' WHEN r.distance_km > 60 THEN 'medium' ELSE 'short' END AS distance_band
FROM published_trips t JOIN published_routes r ON t.route_id = r.route_id
