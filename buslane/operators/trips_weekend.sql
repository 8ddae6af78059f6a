-- Each published trip flagged when scheduled on a Saturday or Sunday.
SELECT trip_id, isodow(scheduled_time) >= 6 AS is_weekend FROM published_trips
