-- The clean passenger_load table: what clean_passenger_load returns.
SELECT * FROM clean_passenger_load
