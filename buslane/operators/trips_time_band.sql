-- Each published trip's time band from the hour of its scheduled time.
SELECT trip_id, scheduled_time,
       CASE WHEN hour(scheduled_time) BETWEEN 7 AND 9 OR hour(scheduled_time) BETWEEN 17 AND 19 THEN 'peak'
            WHEN hour(scheduled_time) BETWEEN 10 AND 16 THEN 'midday' ELSE 'off_peak' END AS time_band
FROM published_trips
