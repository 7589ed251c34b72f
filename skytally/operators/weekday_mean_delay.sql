-- Mean arrival delay per stated weekday, blanks as zero.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL)
SELECT day_of_week AS day, sum(coalesce(arrival_delay, 0))::DOUBLE / count(*) AS delay
FROM v GROUP BY 1
