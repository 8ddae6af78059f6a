-- Gaps in minutes between consecutive departures per route and service day (two or more departures).
WITH d AS (
  SELECT route_id, CAST(scheduled_time AS DATE) AS service_date, scheduled_time,
         (epoch_us(scheduled_time) - epoch_us(lag(scheduled_time) OVER (PARTITION BY route_id, CAST(scheduled_time AS DATE)
                                                                       ORDER BY scheduled_time, trip_id))) / 60000000.0 AS gap
  FROM published_trips)
SELECT route_id, service_date, count(*) AS departures,
       (epoch_us(max(scheduled_time)) - epoch_us(min(scheduled_time))) / 60000000.0 / (count(*) - 1) AS avg_headway,
       max(gap) AS max_headway
FROM d GROUP BY route_id, service_date HAVING count(*) >= 2
