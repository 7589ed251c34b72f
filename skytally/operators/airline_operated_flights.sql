-- Flights not cancelled, per airline.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL)
SELECT coalesce(airline, '') AS airline, count(*)::BIGINT AS count
FROM v WHERE coalesce(cancelled, 0) = 0 GROUP BY 1
