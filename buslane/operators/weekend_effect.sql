-- Mean head count per route name on weekday and weekend trips, and the difference.
WITH g AS (
  SELECT r.route_name,
         avg(p.passenger_count) FILTER (WHERE isodow(t.scheduled_time) < 6) AS weekday_avg,
         avg(p.passenger_count) FILTER (WHERE isodow(t.scheduled_time) >= 6) AS weekend_avg
  FROM published_passenger_load p JOIN published_trips t ON p.trip_id = t.trip_id
  JOIN published_routes r ON t.route_id = r.route_id GROUP BY r.route_name)
SELECT route_name, weekday_avg, weekend_avg, weekend_avg - weekday_avg AS uplift FROM g
