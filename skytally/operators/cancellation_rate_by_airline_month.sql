-- Monthly cancellation rate per airline.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL)
SELECT coalesce(airline, '') AS airline, year(flight_date)::INT AS year, month(flight_date)::INT AS month,
       count(*)::BIGINT AS flights, count(*) FILTER (WHERE cancelled = 1)::BIGINT AS cancelled,
       count(*) FILTER (WHERE cancelled = 1)::DOUBLE / count(*) AS rate
FROM v GROUP BY 1, 2, 3
