-- The stream's clean head counts: exactly the rows of the batch cleaning job.
SELECT * FROM clean_passenger_load
