-- Trip reports kept by the delay test whose stated delay differs from the recomputed one.
SELECT trip_id, logged_at, stated AS stated_delay, recomputed AS delay_minutes, recomputed - stated AS difference
FROM checked_trips WHERE stated <> recomputed
