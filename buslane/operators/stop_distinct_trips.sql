-- Head-count rows and distinct trips per stop.
SELECT stop_id, count(*) AS load_rows, CAST(count(DISTINCT trip_id) AS DOUBLE) AS distinct_trips
FROM published_passenger_load GROUP BY stop_id
