-- Flights whose cause minutes do not add up to their arrival delay.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL)
SELECT coalesce(airline, '') AS airline, count(*)::BIGINT AS rows_with_causes,
       count(*) FILTER (WHERE coalesce(air_system_delay, 0) + coalesce(security_delay, 0) + coalesce(airline_delay, 0)
             + coalesce(late_aircraft_delay, 0) + coalesce(weather_delay, 0) <> coalesce(arrival_delay, 0))::BIGINT AS mismatched
FROM v WHERE air_system_delay IS NOT NULL OR security_delay IS NOT NULL OR airline_delay IS NOT NULL
          OR late_aircraft_delay IS NOT NULL OR weather_delay IS NOT NULL
GROUP BY 1
