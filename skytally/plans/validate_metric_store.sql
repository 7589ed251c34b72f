-- Problems of the report control table.
WITH known(metric_name) AS (VALUES ('TopAirportsByFlights'), ('OnTimeAirlines'), ('TopAirlinesAndAirports'),
  ('FlightsByDayOfWeek'), ('DelayReasons'), ('DelayPercents')),
i AS (
  SELECT metric_name, 'unknown_metric' AS issue FROM metric_store WHERE metric_name IS NULL OR metric_name NOT IN (SELECT metric_name FROM known)
  UNION ALL SELECT metric_name, 'duplicate_metric' FROM metric_store GROUP BY 1 HAVING count(*) > 1
  UNION ALL SELECT metric_name, 'missing_metric' FROM known WHERE metric_name NOT IN (SELECT metric_name FROM metric_store WHERE metric_name IS NOT NULL)
  UNION ALL SELECT metric_name, 'bad_order' FROM metric_store WHERE "order" IS NULL OR "order" NOT IN ('asc', 'desc')
  UNION ALL SELECT metric_name, 'negative_top' FROM metric_store WHERE top IS NULL OR top < 0
  UNION ALL SELECT metric_name, 'bad_dates' FROM metric_store WHERE date IS NULL OR date_from IS NULL OR date_to IS NULL OR date_from > date_to
  UNION ALL SELECT metric_name, 'missing_path' FROM metric_store WHERE coalesce(path, '') = '' OR coalesce(path_all, '') = ''
)
SELECT DISTINCT metric_name, issue FROM i
