-- Trailing seven-day mean departure delay per airport and day.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL), d AS (
  SELECT coalesce(origin_airport, '') AS origin_airport, flight_date FROM v GROUP BY 1, 2
), x AS (
  SELECT d.origin_airport, d.flight_date, count(v.departure_delay) AS n, sum(v.departure_delay) AS s
  FROM d LEFT JOIN v ON coalesce(v.origin_airport, '') = d.origin_airport
   AND v.flight_date BETWEEN d.flight_date - INTERVAL 6 DAY AND d.flight_date
  GROUP BY 1, 2
)
SELECT origin_airport, flight_date, n::BIGINT AS window_rows, CASE WHEN n = 0 THEN NULL ELSE s::DOUBLE / n END AS mean_departure_delay
FROM x
