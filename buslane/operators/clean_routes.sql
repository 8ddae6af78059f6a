-- The clean routes table: what clean_routes returns.
SELECT * FROM clean_routes
