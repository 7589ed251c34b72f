-- Legs and airborne block minutes per aircraft and day.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL)
SELECT tail_number, flight_date, count(*)::BIGINT AS legs, coalesce(sum(elapsed_time), 0)::BIGINT AS block_minutes
FROM v WHERE coalesce(cancelled, 0) <> 1 AND tail_number IS NOT NULL AND tail_number <> ''
GROUP BY 1, 2
