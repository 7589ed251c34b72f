-- Each airline's share of departures at each origin.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL), c AS (
  SELECT coalesce(origin_airport, '') AS origin_airport, coalesce(airline, '') AS airline, count(*) AS departures FROM v GROUP BY 1, 2
)
SELECT origin_airport, airline, departures::BIGINT AS departures,
       departures::DOUBLE / sum(departures) OVER (PARTITION BY origin_airport) AS share
FROM c
