-- The current head-count table: per load_id the latest clean recount (ties: greater count, trip, stop; null lowest).
SELECT load_id, trip_id, stop_id, passenger_count, logged_at FROM (
  SELECT *, row_number() OVER (PARTITION BY load_id ORDER BY logged_at DESC, passenger_count DESC,
                                 trip_id DESC NULLS LAST, stop_id DESC NULLS LAST) AS rk
  FROM clean_passenger_load)
WHERE rk = 1
