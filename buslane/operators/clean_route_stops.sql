-- The clean route_stops table: what clean_route_stops returns.
SELECT * FROM clean_route_stops
