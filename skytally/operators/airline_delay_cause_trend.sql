-- Per airline, month and delay cause: flights that cause delayed and its minutes.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL),
g AS (
  SELECT coalesce(airline, '') AS airline, year(flight_date)::INT AS year, month(flight_date)::INT AS month, * EXCLUDE (airline, year, month)
  FROM v
)
SELECT airline, year, month, 'AIR_SYSTEM_DELAY' AS reason, count(*) FILTER (WHERE coalesce(air_system_delay, 0) > 0)::BIGINT AS flights,
       coalesce(sum(air_system_delay), 0)::BIGINT AS minutes FROM g GROUP BY 1, 2, 3
UNION ALL SELECT airline, year, month, 'SECURITY_DELAY', count(*) FILTER (WHERE coalesce(security_delay, 0) > 0)::BIGINT,
       coalesce(sum(security_delay), 0)::BIGINT FROM g GROUP BY 1, 2, 3
UNION ALL SELECT airline, year, month, 'AIRLINE_DELAY', count(*) FILTER (WHERE coalesce(airline_delay, 0) > 0)::BIGINT,
       coalesce(sum(airline_delay), 0)::BIGINT FROM g GROUP BY 1, 2, 3
UNION ALL SELECT airline, year, month, 'LATE_AIRCRAFT_DELAY', count(*) FILTER (WHERE coalesce(late_aircraft_delay, 0) > 0)::BIGINT,
       coalesce(sum(late_aircraft_delay), 0)::BIGINT FROM g GROUP BY 1, 2, 3
UNION ALL SELECT airline, year, month, 'WEATHER_DELAY', count(*) FILTER (WHERE coalesce(weather_delay, 0) > 0)::BIGINT,
       coalesce(sum(weather_delay), 0)::BIGINT FROM g GROUP BY 1, 2, 3
