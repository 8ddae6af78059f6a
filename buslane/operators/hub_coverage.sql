-- Routes, mean distance and total kilometres per origin town.
SELECT start_stop AS district_hub, count(*) AS routes_originating,
       CAST(sign(sum(distance_km)) * ((2 * abs(CAST(sum(distance_km) AS HUGEINT)) * 10 + count(*)) // (2 * count(*))) AS DOUBLE) / 10
         AS avg_route_distance,
       CAST(sum(distance_km) AS BIGINT) AS total_km_covered
FROM published_routes GROUP BY start_stop ORDER BY routes_originating DESC, district_hub
