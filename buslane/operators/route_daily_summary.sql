-- Per route and service day with a trip or a bill: trips, mean delay, head counts and fuel.
WITH t AS (SELECT trip_id, route_id, CAST(scheduled_time AS DATE) AS service_date, delay_minutes FROM published_trips),
ts AS (SELECT route_id, service_date, count(*) AS trips, avg(delay_minutes) AS avg_delay FROM t GROUP BY 1, 2),
ls AS (SELECT t.route_id, t.service_date, count(*) AS load_rows, sum(p.passenger_count) AS passengers
       FROM t JOIN published_passenger_load p ON p.trip_id = t.trip_id GROUP BY 1, 2),
fs AS (SELECT route_id, date AS service_date, count(*) AS fuel_bills, sum(fuel_cost) AS fuel_cost FROM published_fuel_expenses GROUP BY 1, 2),
k AS (SELECT route_id, service_date FROM ts UNION SELECT route_id, service_date FROM fs)
SELECT k.route_id, k.service_date, CAST(coalesce(ts.trips, 0) AS BIGINT) AS trips, ts.avg_delay,
       CAST(coalesce(ls.load_rows, 0) AS BIGINT) AS load_rows, CAST(coalesce(ls.passengers, 0) AS BIGINT) AS passengers,
       CAST(coalesce(fs.fuel_bills, 0) AS BIGINT) AS fuel_bills, CAST(coalesce(fs.fuel_cost, 0) AS DECIMAL(20,2)) AS fuel_cost
FROM k LEFT JOIN ts USING (route_id, service_date) LEFT JOIN ls USING (route_id, service_date)
     LEFT JOIN fs USING (route_id, service_date)
