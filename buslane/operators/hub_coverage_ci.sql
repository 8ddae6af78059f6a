-- Hub coverage with town names compared ignoring case and accents; the hub shows its smallest spelling.
SELECT min(start_stop) AS district_hub, count(*) AS routes_originating,
       CAST(sign(sum(distance_km)) * ((2 * abs(CAST(sum(distance_km) AS HUGEINT)) * 10 + count(*)) // (2 * count(*))) AS DOUBLE) / 10
         AS avg_route_distance,
       CAST(sum(distance_km) AS BIGINT) AS total_km_covered
FROM published_routes GROUP BY lower(strip_accents(start_stop))
