-- One bar per name at the mean of its ranked occupancies, flagged below 50.
WITH pairs AS (
  SELECT r.route_name, b.capacity, p.passenger_count
  FROM published_passenger_load p
  JOIN published_trips t ON p.trip_id = t.trip_id
  JOIN published_routes r ON t.route_id = r.route_id
  JOIN published_buses b ON b.route_id = r.route_id),
g AS (SELECT route_name, capacity, CAST(sum(passenger_count) AS HUGEINT) AS s, CAST(count(*) AS HUGEINT) AS n
      FROM pairs GROUP BY route_name, capacity),
ranked AS (
  SELECT route_name, capacity,
         CAST((2 * s * 100 * 10 + n * capacity) // (2 * n * capacity) AS DOUBLE) / 10 AS occupancy_pct
  FROM g ORDER BY occupancy_pct, route_name, capacity LIMIT 10)
SELECT route_name, avg(occupancy_pct) AS occupancy_pct, avg(occupancy_pct) < 50 AS below_threshold
FROM ranked GROUP BY route_name
