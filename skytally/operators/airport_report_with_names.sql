-- Departures per origin airport with name, city and state.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL), a AS (SELECT DISTINCT iata_code, airport, city, state FROM airports),
c AS (SELECT coalesce(origin_airport, '') AS airport, count(*)::BIGINT AS count FROM v GROUP BY 1)
SELECT c.airport, a.airport AS airport_name, a.city, a.state, c.count FROM c LEFT JOIN a ON c.airport = a.iata_code
