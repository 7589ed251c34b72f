-- Every report's totals over valid flights up to its watermark.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL), w AS (SELECT metric_name, date_to FROM metric_store),
b AS (SELECT v.*, w.metric_name AS m FROM v JOIN w ON v.flight_date <= w.date_to),
rebuilt AS (
  SELECT 'TopAirportsByFlights' AS metric_name, NULL::VARCHAR AS airline, coalesce(origin_airport, '') AS airport, NULL::INT AS day, NULL::VARCHAR AS reason,
         count(*)::BIGINT AS flights, NULL::BIGINT AS minutes FROM b WHERE m = 'TopAirportsByFlights' GROUP BY 3
  UNION ALL SELECT 'OnTimeAirlines', coalesce(airline, ''), NULL, NULL, NULL, count(*)::BIGINT, NULL FROM b
   WHERE m = 'OnTimeAirlines' AND coalesce(cancelled, 0) = 0 GROUP BY 2
  UNION ALL SELECT 'TopAirlinesAndAirports', airline, airport, NULL, NULL, count(*)::BIGINT, NULL FROM (
     SELECT coalesce(airline, '') AS airline, coalesce(origin_airport, '') AS airport FROM b WHERE m = 'TopAirlinesAndAirports' AND coalesce(departure_delay, 0) <= 0
     UNION ALL SELECT coalesce(airline, ''), coalesce(destination_airport, '') FROM b WHERE m = 'TopAirlinesAndAirports' AND coalesce(departure_delay, 0) <= 0
  ) GROUP BY 2, 3
  UNION ALL SELECT 'FlightsByDayOfWeek', NULL, NULL, day_of_week, NULL, count(*)::BIGINT, sum(coalesce(arrival_delay, 0))::BIGINT FROM b
   WHERE m = 'FlightsByDayOfWeek' GROUP BY 4
  UNION ALL SELECT 'DelayReasons', NULL, NULL, NULL, reason, n::BIGINT, NULL FROM (
     SELECT 'AIR_SYSTEM_DELAY' AS reason, count(*) FILTER (WHERE coalesce(air_system_delay, 0) > 0) AS n FROM b WHERE m = 'DelayReasons'
     UNION ALL SELECT 'SECURITY_DELAY', count(*) FILTER (WHERE coalesce(security_delay, 0) > 0) FROM b WHERE m = 'DelayReasons'
     UNION ALL SELECT 'AIRLINE_DELAY', count(*) FILTER (WHERE coalesce(airline_delay, 0) > 0) FROM b WHERE m = 'DelayReasons'
     UNION ALL SELECT 'LATE_AIRCRAFT_DELAY', count(*) FILTER (WHERE coalesce(late_aircraft_delay, 0) > 0) FROM b WHERE m = 'DelayReasons'
     UNION ALL SELECT 'WEATHER_DELAY', count(*) FILTER (WHERE coalesce(weather_delay, 0) > 0) FROM b WHERE m = 'DelayReasons'
  ) WHERE n > 0 AND 'DelayReasons' IN (SELECT metric_name FROM w)
  UNION ALL SELECT 'DelayPercents', NULL, NULL, NULL, reason, NULL, mins::BIGINT FROM (
     SELECT 'AIR_SYSTEM_DELAY' AS reason, coalesce(sum(air_system_delay) FILTER (WHERE m = 'DelayPercents'), 0) AS mins FROM b
     UNION ALL SELECT 'SECURITY_DELAY', coalesce(sum(security_delay) FILTER (WHERE m = 'DelayPercents'), 0) FROM b
     UNION ALL SELECT 'AIRLINE_DELAY', coalesce(sum(airline_delay) FILTER (WHERE m = 'DelayPercents'), 0) FROM b
     UNION ALL SELECT 'LATE_AIRCRAFT_DELAY', coalesce(sum(late_aircraft_delay) FILTER (WHERE m = 'DelayPercents'), 0) FROM b
     UNION ALL SELECT 'WEATHER_DELAY', coalesce(sum(weather_delay) FILTER (WHERE m = 'DelayPercents'), 0) FROM b
  ) WHERE 'DelayPercents' IN (SELECT metric_name FROM w)
)
SELECT * FROM rebuilt
