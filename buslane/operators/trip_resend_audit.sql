-- Trips with two or more distinct clean reports and the delay change from first to kept report.
WITH v AS (SELECT DISTINCT * FROM clean_trips),
r AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY logged_at DESC, actual_time DESC, scheduled_time DESC,
                                 delay_minutes DESC, route_id DESC NULLS LAST) AS last_rank,
            row_number() OVER (PARTITION BY trip_id ORDER BY logged_at, actual_time, scheduled_time,
                                 delay_minutes, route_id NULLS FIRST) AS first_rank,
            count(*) OVER (PARTITION BY trip_id) AS versions
  FROM v)
SELECT trip_id, max(versions) AS versions, min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at,
       CAST(max(delay_minutes) FILTER (WHERE last_rank = 1) - max(delay_minutes) FILTER (WHERE first_rank = 1) AS INTEGER) AS delay_change
FROM r WHERE versions >= 2 GROUP BY trip_id
