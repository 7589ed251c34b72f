-- On-time departures per (airline, airport), both endpoints credited.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL), ends AS (
  SELECT coalesce(airline, '') AS airline, coalesce(origin_airport, '') AS airport FROM v
  WHERE coalesce(departure_delay, 0) <= 0
  UNION ALL
  SELECT coalesce(airline, '') AS airline, coalesce(destination_airport, '') AS airport FROM v
  WHERE coalesce(departure_delay, 0) <= 0
)
SELECT airline, airport, count(*)::BIGINT AS count FROM ends GROUP BY 1, 2
