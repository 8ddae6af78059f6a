-- The clean stops table: what clean_stops returns.
SELECT * FROM clean_stops
