-- Flights, mean departure delay and late share per scheduled hour.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL), h AS (
  SELECT *, CAST(substr(scheduled_departure, 1, 2) AS INT) AS hour FROM v
  WHERE regexp_full_match(scheduled_departure, '[0-9]{4}') AND substr(scheduled_departure, 1, 2) <= '23'
)
SELECT hour, count(*)::BIGINT AS flights, avg(departure_delay)::DOUBLE AS mean_departure_delay,
       CASE WHEN count(departure_delay) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE departure_delay >= 15)::DOUBLE / count(departure_delay) END AS late_share
FROM h GROUP BY hour
