-- Per route (null included): clean trip reports, those logged over 24 hours after arrival, and their share.
WITH g AS (
  SELECT route_id, count(*) AS reports,
         count(*) FILTER (WHERE epoch_us(logged_at) - epoch_us(actual_time) > 86400000000) AS late_reports
  FROM clean_trips GROUP BY route_id)
SELECT route_id, reports, late_reports, CAST((2 * late_reports * 100 * 10 + reports) // (2 * reports) AS DOUBLE) / 10 AS late_pct FROM g
