-- The stream's clean trips: exactly the rows of the batch cleaning job.
SELECT * FROM clean_trips
