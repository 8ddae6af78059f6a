-- Trips more than three population standard deviations above their route's mean delay.
WITH s AS (SELECT route_id, avg(delay_minutes) AS m, stddev_pop(delay_minutes) AS sd FROM published_trips GROUP BY route_id)
SELECT t.trip_id, t.route_id, t.delay_minutes, s.m AS route_mean, (t.delay_minutes - s.m) / s.sd AS z
FROM published_trips t JOIN s ON t.route_id = s.route_id
WHERE s.sd > 0 AND t.delay_minutes > s.m + 3 * s.sd
