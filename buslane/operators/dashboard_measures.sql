-- Headline figures of the four dashboard pages, one row per page and measure.
SELECT * FROM (
  SELECT 'route_overview' AS page, unnest(['routes', 'route_names', 'origin_hubs', 'total_route_km', 'avg_route_km']) AS measure,
         unnest([count(*), count(DISTINCT route_name), count(DISTINCT start_stop), coalesce(sum(distance_km), 0),
                 coalesce(avg(distance_km), 0)]::DOUBLE[]) AS value
  FROM published_routes)
UNION ALL
SELECT * FROM (
  SELECT 'route_overview', unnest(['buses', 'total_seats', 'avg_capacity']),
         unnest([count(*), coalesce(sum(capacity), 0), coalesce(avg(capacity), 0)]::DOUBLE[])
  FROM published_buses)
UNION ALL
SELECT * FROM (
  SELECT 'delay_analysis', unnest(['trips', 'avg_delay', 'max_delay', 'on_time_pct', 'over_20_min_pct']),
         unnest([count(*), coalesce(avg(delay_minutes), 0), coalesce(max(delay_minutes), 0),
                 coalesce(avg(CASE WHEN delay_minutes <= 5 THEN 1.0 ELSE 0.0 END) * 100, 0),
                 coalesce(avg(CASE WHEN delay_minutes > 20 THEN 1.0 ELSE 0.0 END) * 100, 0)]::DOUBLE[])
  FROM published_trips)
UNION ALL
SELECT * FROM (
  SELECT 'passenger_load', unnest(['load_rows', 'passengers', 'avg_passengers', 'max_passengers', 'stops_served']),
         unnest([count(*), coalesce(sum(passenger_count), 0), coalesce(avg(passenger_count), 0),
                 coalesce(max(passenger_count), 0), count(DISTINCT stop_id)]::DOUBLE[])
  FROM published_passenger_load)
UNION ALL
SELECT * FROM (
  SELECT 'financial_summary', unnest(['fuel_bills', 'total_fuel_cost', 'avg_bill']),
         unnest([count(*), coalesce(sum(fuel_cost), 0), coalesce(avg(fuel_cost), 0)]::DOUBLE[])
  FROM published_fuel_expenses)
UNION ALL
SELECT 'financial_summary', 'estimated_revenue', CAST(coalesce(sum(passenger_count), 0) * 15 AS DOUBLE)
FROM published_passenger_load
