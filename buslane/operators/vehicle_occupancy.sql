-- Occupancy of each bus over the trips it was last put on.
WITH assigned AS (
  SELECT d.trip_id, d.bus_id FROM duties d
  WHERE d.trip_id IN (SELECT trip_id FROM published_trips) AND d.bus_id IN (SELECT bus_id FROM published_buses)
  QUALIFY row_number() OVER (PARTITION BY d.trip_id ORDER BY d.logged_at DESC, d.duty_id DESC, d.bus_id DESC) = 1),
used AS (
  SELECT a.bus_id, count(DISTINCT a.trip_id) AS trips, count(p.load_id) AS n, sum(p.passenger_count) AS s
  FROM assigned a LEFT JOIN published_passenger_load p ON p.trip_id = a.trip_id GROUP BY a.bus_id)
SELECT b.bus_id, b.bus_type, b.capacity, coalesce(u.trips, 0) AS trips, coalesce(u.n, 0) AS load_rows,
       CASE WHEN u.n > 0 THEN ((20 * u.s + u.n) // (2 * u.n)) / 10.0 END AS avg_passengers,
       CASE WHEN u.n > 0 THEN ((2000 * u.s + u.n * b.capacity) // (2 * u.n * b.capacity)) / 10.0 END AS occupancy_pct
FROM published_buses b LEFT JOIN used u ON u.bus_id = b.bus_id
