-- Invalid raw flight rows with their reason.
SELECT source_file, loaded_at, year, month, day, airline, flight_number, origin_airport,
       CASE WHEN year IS NULL OR month IS NULL OR day IS NULL OR day_of_week IS NULL OR flight_number IS NULL THEN 'missing_required'
            ELSE 'impossible_date' END AS reason
FROM flights
WHERE year IS NULL OR month IS NULL OR day IS NULL OR day_of_week IS NULL OR flight_number IS NULL
   OR try(make_date(year, month, day)) IS NULL
