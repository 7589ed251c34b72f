-- Rows whose stated weekday contradicts their date.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL)
SELECT source_file, loaded_at, flight_date, airline, flight_number, origin_airport,
       day_of_week AS stated_day, isodow(flight_date)::INT AS actual_day
FROM v WHERE day_of_week <> isodow(flight_date)
