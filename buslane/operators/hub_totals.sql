-- The hub chart: routes and kilometres per origin town.
SELECT start_stop AS district_hub, count(*) AS routes_originating, CAST(sum(distance_km) AS BIGINT) AS total_km_covered
FROM published_routes GROUP BY start_stop
