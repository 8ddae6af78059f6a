-- Mean head count per time band of the trip.
WITH g AS (
  SELECT CASE WHEN hour(t.scheduled_time) BETWEEN 7 AND 9 OR hour(t.scheduled_time) BETWEEN 17 AND 19 THEN 'peak'
              WHEN hour(t.scheduled_time) BETWEEN 10 AND 16 THEN 'midday' ELSE 'off_peak' END AS time_band,
         count(*) AS n, CAST(sum(p.passenger_count) AS HUGEINT) AS s
  FROM published_passenger_load p JOIN published_trips t ON p.trip_id = t.trip_id GROUP BY 1)
SELECT time_band, n AS load_rows, CAST((2 * s * 10 + n) // (2 * n) AS DOUBLE) / 10 AS avg_passengers FROM g
