-- Departures per state of the origin airport.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL), a AS (SELECT DISTINCT iata_code, state FROM airports)
SELECT a.state, count(*)::BIGINT AS departures
FROM v LEFT JOIN a ON coalesce(v.origin_airport, '') = a.iata_code GROUP BY 1
