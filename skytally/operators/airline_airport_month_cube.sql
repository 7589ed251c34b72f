-- Counts by airline, origin and month with subtotals.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL), f AS (
  SELECT coalesce(airline, '') AS airline, coalesce(origin_airport, '') AS airport,
         strftime(flight_date, '%Y-%m') AS month FROM v
)
SELECT 'airline_airport_month' AS level, airline, airport, month, count(*)::BIGINT AS flights FROM f GROUP BY 2, 3, 4
UNION ALL SELECT 'airline', airline, NULL, NULL, count(*)::BIGINT FROM f GROUP BY 2
UNION ALL SELECT 'airport', NULL, airport, NULL, count(*)::BIGINT FROM f GROUP BY 3
UNION ALL SELECT 'total', NULL, NULL, NULL, count(*)::BIGINT FROM f
