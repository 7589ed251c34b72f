-- Flights with positive minutes per delay cause; causes with none are absent.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL), c AS (
  SELECT 'AIR_SYSTEM_DELAY' AS reason, count(*) FILTER (WHERE coalesce(air_system_delay, 0) > 0) AS n FROM v
  UNION ALL SELECT 'SECURITY_DELAY', count(*) FILTER (WHERE coalesce(security_delay, 0) > 0) FROM v
  UNION ALL SELECT 'AIRLINE_DELAY', count(*) FILTER (WHERE coalesce(airline_delay, 0) > 0) FROM v
  UNION ALL SELECT 'LATE_AIRCRAFT_DELAY', count(*) FILTER (WHERE coalesce(late_aircraft_delay, 0) > 0) FROM v
  UNION ALL SELECT 'WEATHER_DELAY', count(*) FILTER (WHERE coalesce(weather_delay, 0) > 0) FROM v
)
SELECT reason, n::BIGINT AS count FROM c WHERE n > 0
