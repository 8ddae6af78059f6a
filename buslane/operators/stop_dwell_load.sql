-- Head counts and their mean per stop and time band.
SELECT p.stop_id, s.stop_name,
       CASE WHEN hour(t.scheduled_time) IN (7, 8, 9, 17, 18, 19) THEN 'peak'
            WHEN hour(t.scheduled_time) BETWEEN 10 AND 16 THEN 'midday' ELSE 'off_peak' END AS time_band,
       count(*) AS load_rows, avg(p.passenger_count) AS avg_passengers
FROM published_passenger_load p JOIN published_trips t ON p.trip_id = t.trip_id JOIN published_stops s ON p.stop_id = s.stop_id
GROUP BY ALL
