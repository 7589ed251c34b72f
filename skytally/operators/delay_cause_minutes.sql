-- Total minutes per delay cause, always five rows.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL)
SELECT 'AIR_SYSTEM_DELAY' AS reason, coalesce(sum(air_system_delay), 0)::BIGINT AS minutes FROM v
UNION ALL SELECT 'SECURITY_DELAY', coalesce(sum(security_delay), 0)::BIGINT FROM v
UNION ALL SELECT 'AIRLINE_DELAY', coalesce(sum(airline_delay), 0)::BIGINT FROM v
UNION ALL SELECT 'LATE_AIRCRAFT_DELAY', coalesce(sum(late_aircraft_delay), 0)::BIGINT FROM v
UNION ALL SELECT 'WEATHER_DELAY', coalesce(sum(weather_delay), 0)::BIGINT FROM v
