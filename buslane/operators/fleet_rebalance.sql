-- The fleet shared among routes by passengers carried, largest remainders first.
WITH per_route AS (
  SELECT r.route_id, r.route_name,
         CAST(coalesce((SELECT sum(p.passenger_count) FROM published_passenger_load p JOIN published_trips t ON p.trip_id = t.trip_id
                        WHERE t.route_id = r.route_id), 0) AS HUGEINT) AS p,
         (SELECT count(*) FROM published_buses b WHERE b.route_id = r.route_id) AS now
  FROM published_routes r),
totals AS (SELECT sum(p) AS all_p, sum(now) AS all_b FROM per_route),
shares AS (
  SELECT route_id, route_name, p, now, all_p, all_b,
         CASE WHEN all_p > 0 THEN (all_b * p) // all_p END AS whole, CASE WHEN all_p > 0 THEN (all_b * p) % all_p END AS rest
  FROM per_route, totals),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY rest DESC, route_id) AS place, all_b - sum(whole) OVER () AS left_over FROM shares),
proposed AS (
  SELECT *, CASE WHEN all_p > 0 THEN whole + CASE WHEN place <= left_over THEN 1 ELSE 0 END ELSE now END AS then_ FROM ranked)
SELECT route_id, route_name, CAST(p AS BIGINT) AS passengers, now AS buses_now, CAST(then_ AS BIGINT) AS buses_proposed,
       CAST(then_ - now AS BIGINT) AS change
FROM proposed
