-- The next control table after refreshing every report from its watermark.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL), b AS (
  SELECT s.metric_name, min(v.flight_date) AS lo, max(v.flight_date) AS hi, count(v.flight_date) AS n
  FROM metric_store s LEFT JOIN v ON v.flight_date > s.date_to GROUP BY 1
)
SELECT s.metric_name, s.top, s."order", CASE WHEN b.n > 0 THEN current_date ELSE s.date END AS date,
       CASE WHEN b.n > 0 THEN b.lo ELSE s.date_from END AS date_from, CASE WHEN b.n > 0 THEN b.hi ELSE s.date_to END AS date_to,
       s.path, s.path_all
FROM metric_store s JOIN b USING (metric_name)
