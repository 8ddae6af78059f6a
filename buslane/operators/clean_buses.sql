-- The clean buses table: what clean_buses returns.
SELECT * FROM clean_buses
