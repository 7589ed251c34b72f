-- The twenty routes with the most valid flights.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL), c AS (
  SELECT coalesce(origin_airport, '') AS origin_airport, coalesce(destination_airport, '') AS destination_airport,
         count(*)::BIGINT AS flights FROM v GROUP BY 1, 2
)
SELECT rank::INT AS rank, origin_airport, destination_airport, flights FROM (
  SELECT *, row_number() OVER (ORDER BY flights DESC, origin_airport, destination_airport) AS rank FROM c
) WHERE rank <= 20
