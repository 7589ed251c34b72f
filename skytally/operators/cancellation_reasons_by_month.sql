-- Cancelled flights per month and reason.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL)
SELECT year(flight_date)::INT AS year, month(flight_date)::INT AS month,
       coalesce(cancellation_reason, '') AS cancellation_reason, count(*)::BIGINT AS cancelled
FROM v WHERE cancelled = 1 GROUP BY 1, 2, 3
