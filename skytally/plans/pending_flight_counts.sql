-- Per report: valid flights after its watermark and their date range.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL)
SELECT s.metric_name, count(v.flight_date)::BIGINT AS pending_rows, min(v.flight_date) AS date_from, max(v.flight_date) AS date_to
FROM metric_store s LEFT JOIN v ON v.flight_date > s.date_to GROUP BY s.metric_name
