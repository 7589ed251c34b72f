-- Per report: rows dated on or before its watermark but loaded after its last run.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL)
SELECT s.metric_name, count(v.flight_date)::BIGINT AS late_rows, min(v.flight_date) AS first_flight_date,
       max(v.flight_date) AS last_flight_date
FROM metric_store s LEFT JOIN v ON v.flight_date <= s.date_to
 AND v.loaded_at >= (s.date + INTERVAL 1 DAY)::TIMESTAMP AT TIME ZONE 'UTC'
GROUP BY s.metric_name
