-- Saved weekday sums and counts merged with flights after the watermark.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL), s AS (
  SELECT day, flights, minutes FROM report_state WHERE metric_name = 'FlightsByDayOfWeek'
  UNION ALL SELECT day_of_week, 1, coalesce(arrival_delay, 0) FROM v WHERE flight_date > (SELECT date_to FROM metric_store WHERE metric_name = 'FlightsByDayOfWeek')
)
SELECT day, sum(minutes)::DOUBLE / sum(flights) AS delay FROM s GROUP BY 1
