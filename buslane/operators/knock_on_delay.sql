-- Delay a bus took over from its previous trip, and the trip at the start of each such chain.
WITH RECURSIVE driven AS (
  SELECT trip_id, arg_max(bus_id, (logged_at, duty_id, bus_id)) AS bus_id
  FROM duties
  WHERE trip_id IN (SELECT trip_id FROM published_trips) AND bus_id IN (SELECT bus_id FROM published_buses)
  GROUP BY trip_id
),
numbered AS MATERIALIZED (
  SELECT t.*, d.bus_id, row_number() OVER (PARTITION BY d.bus_id ORDER BY t.scheduled_time, t.trip_id) AS n
  FROM published_trips t JOIN driven d USING (trip_id)
),
linked AS MATERIALIZED (
  SELECT b.trip_id, b.bus_id, b.n, a.trip_id AS previous_trip_id, b.delay_minutes,
    CASE WHEN a.trip_id IS NULL THEN 0.0
         ELSE greatest(least(date_diff('second', b.scheduled_time, a.actual_time) / 60.0::DOUBLE, b.delay_minutes), 0) END::DOUBLE AS inherited_minutes
  FROM numbered b LEFT JOIN numbered a ON a.bus_id = b.bus_id AND a.n = b.n - 1
),
traced AS (
  SELECT trip_id, bus_id, n, trip_id AS source_trip_id FROM linked WHERE inherited_minutes = 0
  UNION ALL
  SELECT l.trip_id, l.bus_id, l.n, t.source_trip_id
  FROM traced t JOIN linked l ON l.bus_id = t.bus_id AND l.n = t.n + 1 AND l.inherited_minutes > 0
)
SELECT trip_id, bus_id, previous_trip_id, delay_minutes, inherited_minutes, source_trip_id
FROM linked JOIN traced USING (trip_id, bus_id, n)
