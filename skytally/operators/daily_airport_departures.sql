-- Daily departures and cancellations per origin airport.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL)
SELECT coalesce(origin_airport, '') AS origin_airport, flight_date, count(*)::BIGINT AS departures,
       count(*) FILTER (WHERE cancelled = 1)::BIGINT AS cancelled
FROM v GROUP BY 1, 2
