-- Cleaning and publishing of the seven delivered tables, restated in DuckDB SQL.
-- Views named after the delivered tables (routes, stops, ...) are the input.
-- raw_<t>:       missing-value tokens read as null
-- clean_<t>:     the cleaning rules of buslane.operators.cleaning, in the same order
-- flagged_<t>:   conformed to the published types, with the first failing check as reason
-- published_<t>: rows without a reason
raw_routes AS (
  SELECT route_id, CASE WHEN route_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE route_name END AS route_name, CASE WHEN start_stop IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE start_stop END AS start_stop, CASE WHEN end_stop IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE end_stop END AS end_stop, CASE WHEN distance_km IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE distance_km END AS distance_km FROM routes
),
distinct_routes AS (
  SELECT DISTINCT * FROM raw_routes
),
raw_stops AS (
  SELECT stop_id, CASE WHEN stop_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE stop_name END AS stop_name, CASE WHEN latitude IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE latitude END AS latitude, CASE WHEN longitude IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE longitude END AS longitude FROM stops
),
distinct_stops AS (
  SELECT DISTINCT * FROM raw_stops
),
raw_route_stops AS (
  SELECT id, route_id, stop_id, CASE WHEN stop_order IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE stop_order END AS stop_order FROM route_stops
),
distinct_route_stops AS (
  SELECT DISTINCT * FROM raw_route_stops
),
raw_buses AS (
  SELECT bus_id, CASE WHEN bus_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE bus_type END AS bus_type, CASE WHEN capacity IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE capacity END AS capacity, route_id FROM buses
),
distinct_buses AS (
  SELECT DISTINCT * FROM raw_buses
),
raw_trips AS (
  SELECT trip_id, route_id, CASE WHEN scheduled_time IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE scheduled_time END AS scheduled_time, CASE WHEN actual_time IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE actual_time END AS actual_time, CASE WHEN delay_minutes IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE delay_minutes END AS delay_minutes, logged_at FROM trips
),
distinct_trips AS (
  SELECT DISTINCT * FROM raw_trips
),
raw_passenger_load AS (
  SELECT load_id, trip_id, stop_id, CASE WHEN passenger_count IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE passenger_count END AS passenger_count, logged_at FROM passenger_load
),
distinct_passenger_load AS (
  SELECT DISTINCT * FROM raw_passenger_load
),
raw_fuel_expenses AS (
  SELECT expense_id, route_id, CASE WHEN fuel_cost IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fuel_cost END AS fuel_cost, CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END AS date FROM fuel_expenses
),
distinct_fuel_expenses AS (
  SELECT DISTINCT * FROM raw_fuel_expenses
),
clean_routes AS (
  SELECT * FROM (
    SELECT route_id, regexp_replace(route_name, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS route_name, regexp_replace(start_stop, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS start_stop,
           regexp_replace(end_stop, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS end_stop, (CASE WHEN regexp_matches(regexp_replace(distance_km, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(distance_km, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS distance_km
    FROM distinct_routes)
  WHERE route_id IS NOT NULL AND route_name IS NOT NULL AND start_stop IS NOT NULL AND end_stop IS NOT NULL AND distance_km IS NOT NULL
),
parsed_stops AS (
  SELECT stop_id, regexp_replace(stop_name, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS stop_name, (CASE WHEN regexp_matches(regexp_replace(latitude, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(latitude, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS latitude, (CASE WHEN regexp_matches(regexp_replace(longitude, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(longitude, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS longitude
  FROM distinct_stops
),
clean_stops AS (
  SELECT * FROM parsed_stops
  WHERE latitude BETWEEN 8.0 AND 14.0 AND longitude BETWEEN 76.0 AND 80.5
),
clean_route_stops AS (
  SELECT * FROM (SELECT id, route_id, stop_id, (CASE WHEN regexp_matches(regexp_replace(stop_order, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(stop_order, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS stop_order FROM distinct_route_stops)
  WHERE id IS NOT NULL AND route_id IS NOT NULL AND stop_id IS NOT NULL AND stop_order IS NOT NULL AND stop_order > 0
),
parsed_buses AS (
  SELECT bus_id, regexp_replace(bus_type, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS bus_type, (CASE WHEN regexp_matches(regexp_replace(capacity, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(capacity, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS capacity, route_id FROM distinct_buses
),
clean_buses AS (
  SELECT bus_id,
         CASE WHEN bus_type IN ('Ordinary', 'Express', 'Deluxe', 'AC Sleeper', 'Mini Bus') THEN bus_type ELSE 'Ordinary' END AS bus_type,
         capacity, route_id
  FROM parsed_buses WHERE capacity BETWEEN 10 AND 100
),
parsed_trips AS (
  SELECT trip_id, route_id, (CASE WHEN regexp_matches(regexp_replace(scheduled_time, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(scheduled_time, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END) AS sched, (CASE WHEN regexp_matches(regexp_replace(actual_time, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$') THEN TRY_CAST(replace(regexp_replace(actual_time, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END) AS actual,
         (CASE WHEN regexp_matches(regexp_replace(scheduled_time, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$') THEN TRY_CAST(replace(substr(regexp_replace(scheduled_time, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 1, 19), 'T', ' ') AS TIMESTAMP) END) AS sched_s, (CASE WHEN regexp_matches(regexp_replace(actual_time, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$') THEN TRY_CAST(replace(substr(regexp_replace(actual_time, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 1, 19), 'T', ' ') AS TIMESTAMP) END) AS actual_s,
         delay_minutes, logged_at
  FROM distinct_trips
),
checked_trips AS (
  SELECT *, CAST(round_even((epoch_us(actual) - epoch_us(sched)) / 60000000.0, 0) AS INTEGER) AS recomputed
  FROM (SELECT *, (CASE WHEN regexp_matches(regexp_replace(delay_minutes, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(delay_minutes, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS stated FROM parsed_trips WHERE sched IS NOT NULL AND actual IS NOT NULL)
  WHERE stated BETWEEN 0 AND 120
),
clean_trips AS (
  SELECT trip_id, route_id, sched_s AS scheduled_time, actual_s AS actual_time, recomputed AS delay_minutes, logged_at
  FROM checked_trips
),
parsed_passenger_load AS (
  SELECT load_id, trip_id, stop_id, (CASE WHEN regexp_matches(regexp_replace(passenger_count, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(passenger_count, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS passenger_count, logged_at FROM distinct_passenger_load
),
clean_passenger_load AS (
  SELECT * FROM parsed_passenger_load
  WHERE passenger_count BETWEEN 1 AND 100 AND load_id IS NOT NULL AND trip_id IS NOT NULL AND stop_id IS NOT NULL AND passenger_count IS NOT NULL AND logged_at IS NOT NULL
),
parsed_fuel_expenses AS (
  SELECT expense_id, route_id, (CASE WHEN regexp_matches(regexp_replace(fuel_cost, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(fuel_cost, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS fuel_cost, date FROM distinct_fuel_expenses
),
clean_fuel_expenses AS (
  SELECT expense_id, route_id, fuel_cost, d AS date FROM (
    SELECT expense_id, route_id, fuel_cost, (CASE WHEN regexp_matches(regexp_replace(date, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?$') THEN CAST(TRY_CAST(replace(regexp_replace(date, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'T', ' ') AS TIMESTAMP) AS DATE) END) AS d
    FROM parsed_fuel_expenses WHERE fuel_cost > 0 AND expense_id IS NOT NULL AND route_id IS NOT NULL AND fuel_cost IS NOT NULL AND date IS NOT NULL)
  WHERE d IS NOT NULL
),
conformed_routes AS (
  SELECT route_id, route_name, start_stop, end_stop, TRY_CAST(round(distance_km) AS INTEGER) AS distance_km FROM clean_routes
),
dupkeys_routes AS (
  SELECT route_id FROM conformed_routes GROUP BY route_id HAVING count(*) > 1
),
flagged_routes AS (
  SELECT c.*, CASE WHEN c.route_id IS NULL OR c.route_name IS NULL OR c.start_stop IS NULL OR c.end_stop IS NULL OR c.distance_km IS NULL THEN 'not_null' WHEN length(c.route_name) > 100 OR length(c.start_stop) > 100 OR length(c.end_stop) > 100 THEN 'too_long' WHEN c.route_id IN (SELECT route_id FROM dupkeys_routes) THEN 'duplicate_key' END AS reason FROM conformed_routes c
),
published_routes AS (
  SELECT route_id, route_name, start_stop, end_stop, distance_km FROM flagged_routes WHERE reason IS NULL
),
conformed_stops AS (
  SELECT stop_id, stop_name, TRY_CAST(latitude AS DECIMAL(9,6)) AS latitude, TRY_CAST(longitude AS DECIMAL(9,6)) AS longitude FROM clean_stops
),
dupkeys_stops AS (
  SELECT stop_id FROM conformed_stops GROUP BY stop_id HAVING count(*) > 1
),
flagged_stops AS (
  SELECT c.*, CASE WHEN c.stop_id IS NULL OR c.stop_name IS NULL OR c.latitude IS NULL OR c.longitude IS NULL THEN 'not_null' WHEN length(c.stop_name) > 100 THEN 'too_long' WHEN c.stop_id IN (SELECT stop_id FROM dupkeys_stops) THEN 'duplicate_key' END AS reason FROM conformed_stops c
),
published_stops AS (
  SELECT stop_id, stop_name, latitude, longitude FROM flagged_stops WHERE reason IS NULL
),
conformed_route_stops AS (
  SELECT id, route_id, stop_id, TRY_CAST(round(stop_order) AS INTEGER) AS stop_order FROM clean_route_stops
),
dupkeys_route_stops AS (
  SELECT id FROM conformed_route_stops GROUP BY id HAVING count(*) > 1
),
flagged_route_stops AS (
  SELECT c.*, CASE WHEN c.id IS NULL OR c.route_id IS NULL OR c.stop_id IS NULL OR c.stop_order IS NULL THEN 'not_null' WHEN c.id IN (SELECT id FROM dupkeys_route_stops) THEN 'duplicate_key' WHEN NOT EXISTS (SELECT 1 FROM published_routes pp WHERE pp.route_id = c.route_id) OR NOT EXISTS (SELECT 1 FROM published_stops pp WHERE pp.stop_id = c.stop_id) THEN 'orphan' END AS reason FROM conformed_route_stops c
),
published_route_stops AS (
  SELECT id, route_id, stop_id, stop_order FROM flagged_route_stops WHERE reason IS NULL
),
conformed_buses AS (
  SELECT bus_id, bus_type, TRY_CAST(round(capacity) AS INTEGER) AS capacity, route_id FROM clean_buses
),
dupkeys_buses AS (
  SELECT bus_id FROM conformed_buses GROUP BY bus_id HAVING count(*) > 1
),
flagged_buses AS (
  SELECT c.*, CASE WHEN c.bus_id IS NULL OR c.bus_type IS NULL OR c.capacity IS NULL OR c.route_id IS NULL THEN 'not_null' WHEN length(c.bus_type) > 50 THEN 'too_long' WHEN c.bus_id IN (SELECT bus_id FROM dupkeys_buses) THEN 'duplicate_key' WHEN NOT EXISTS (SELECT 1 FROM published_routes pp WHERE pp.route_id = c.route_id) THEN 'orphan' END AS reason FROM conformed_buses c
),
published_buses AS (
  SELECT bus_id, bus_type, capacity, route_id FROM flagged_buses WHERE reason IS NULL
),
conformed_trips AS (
  SELECT trip_id, route_id, scheduled_time, actual_time, delay_minutes, logged_at FROM clean_trips
),
dupkeys_trips AS (
  SELECT trip_id FROM conformed_trips GROUP BY trip_id HAVING count(*) > 1
),
flagged_trips AS (
  SELECT c.*, CASE WHEN c.trip_id IS NULL OR c.route_id IS NULL OR c.scheduled_time IS NULL OR c.actual_time IS NULL OR c.delay_minutes IS NULL OR c.logged_at IS NULL THEN 'not_null' WHEN c.trip_id IN (SELECT trip_id FROM dupkeys_trips) THEN 'duplicate_key' WHEN NOT EXISTS (SELECT 1 FROM published_routes pp WHERE pp.route_id = c.route_id) THEN 'orphan' END AS reason FROM conformed_trips c
),
published_trips AS (
  SELECT trip_id, route_id, scheduled_time, actual_time, delay_minutes, logged_at FROM flagged_trips WHERE reason IS NULL
),
conformed_passenger_load AS (
  SELECT load_id, trip_id, stop_id, TRY_CAST(round(passenger_count) AS INTEGER) AS passenger_count, logged_at FROM clean_passenger_load
),
dupkeys_passenger_load AS (
  SELECT load_id FROM conformed_passenger_load GROUP BY load_id HAVING count(*) > 1
),
flagged_passenger_load AS (
  SELECT c.*, CASE WHEN c.load_id IS NULL OR c.trip_id IS NULL OR c.stop_id IS NULL OR c.passenger_count IS NULL OR c.logged_at IS NULL THEN 'not_null' WHEN c.load_id IN (SELECT load_id FROM dupkeys_passenger_load) THEN 'duplicate_key' WHEN NOT EXISTS (SELECT 1 FROM published_trips pp WHERE pp.trip_id = c.trip_id) OR NOT EXISTS (SELECT 1 FROM published_stops pp WHERE pp.stop_id = c.stop_id) THEN 'orphan' END AS reason FROM conformed_passenger_load c
),
published_passenger_load AS (
  SELECT load_id, trip_id, stop_id, passenger_count, logged_at FROM flagged_passenger_load WHERE reason IS NULL
),
conformed_fuel_expenses AS (
  SELECT expense_id, route_id, TRY_CAST(fuel_cost AS DECIMAL(10,2)) AS fuel_cost, date FROM clean_fuel_expenses
),
dupkeys_fuel_expenses AS (
  SELECT expense_id FROM conformed_fuel_expenses GROUP BY expense_id HAVING count(*) > 1
),
flagged_fuel_expenses AS (
  SELECT c.*, CASE WHEN c.expense_id IS NULL OR c.route_id IS NULL OR c.fuel_cost IS NULL OR c.date IS NULL THEN 'not_null' WHEN c.expense_id IN (SELECT expense_id FROM dupkeys_fuel_expenses) THEN 'duplicate_key' WHEN NOT EXISTS (SELECT 1 FROM published_routes pp WHERE pp.route_id = c.route_id) THEN 'orphan' END AS reason FROM conformed_fuel_expenses c
),
published_fuel_expenses AS (
  SELECT expense_id, route_id, fuel_cost, date FROM flagged_fuel_expenses WHERE reason IS NULL
)
