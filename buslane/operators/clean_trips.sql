-- The clean trips table: what clean_trips returns.
SELECT * FROM clean_trips
