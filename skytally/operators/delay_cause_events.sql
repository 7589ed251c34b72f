-- One row per valid flight and cause with positive minutes.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL)
SELECT flight_date, airline, flight_number, origin_airport, reason, minutes FROM (
  SELECT flight_date, airline, flight_number, origin_airport, 'AIR_SYSTEM_DELAY' AS reason, air_system_delay AS minutes FROM v
  UNION ALL SELECT flight_date, airline, flight_number, origin_airport, 'SECURITY_DELAY', security_delay FROM v
  UNION ALL SELECT flight_date, airline, flight_number, origin_airport, 'AIRLINE_DELAY', airline_delay FROM v
  UNION ALL SELECT flight_date, airline, flight_number, origin_airport, 'LATE_AIRCRAFT_DELAY', late_aircraft_delay FROM v
  UNION ALL SELECT flight_date, airline, flight_number, origin_airport, 'WEATHER_DELAY', weather_delay FROM v
) WHERE minutes > 0
