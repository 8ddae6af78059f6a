-- The hourly chart: mean head count for every hour that has head counts.
WITH g AS (
  SELECT CAST(hour(t.scheduled_time) AS INTEGER) AS hour_of_day, CAST(sum(p.passenger_count) AS HUGEINT) AS s,
         CAST(count(*) AS HUGEINT) AS n
  FROM published_trips t JOIN published_passenger_load p ON t.trip_id = p.trip_id
  GROUP BY 1)
SELECT hour_of_day, CAST((2 * s * 10 + n) // (2 * n) AS DOUBLE) / 10 AS avg_passengers
FROM g ORDER BY hour_of_day
