-- Each report over all valid flights, ranked in its configured direction, cut at its configured N.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL),
ends AS (
  SELECT coalesce(airline, '') AS airline, coalesce(origin_airport, '') AS airport FROM v WHERE coalesce(departure_delay, 0) <= 0
  UNION ALL
  SELECT coalesce(airline, '') AS airline, coalesce(destination_airport, '') AS airport FROM v WHERE coalesce(departure_delay, 0) <= 0
),
causes AS (
  SELECT 'AIR_SYSTEM_DELAY' AS reason, count(*) FILTER (WHERE coalesce(air_system_delay, 0) > 0) AS n, coalesce(sum(air_system_delay), 0) AS m FROM v
  UNION ALL SELECT 'SECURITY_DELAY', count(*) FILTER (WHERE coalesce(security_delay, 0) > 0), coalesce(sum(security_delay), 0) FROM v
  UNION ALL SELECT 'AIRLINE_DELAY', count(*) FILTER (WHERE coalesce(airline_delay, 0) > 0), coalesce(sum(airline_delay), 0) FROM v
  UNION ALL SELECT 'LATE_AIRCRAFT_DELAY', count(*) FILTER (WHERE coalesce(late_aircraft_delay, 0) > 0), coalesce(sum(late_aircraft_delay), 0) FROM v
  UNION ALL SELECT 'WEATHER_DELAY', count(*) FILTER (WHERE coalesce(weather_delay, 0) > 0), coalesce(sum(weather_delay), 0) FROM v
),
reports AS (
  SELECT 'TopAirportsByFlights' AS metric_name, NULL::VARCHAR AS airline, coalesce(origin_airport, '') AS airport,
         NULL::INT AS day, NULL::VARCHAR AS reason, count(*)::DOUBLE AS measure FROM v GROUP BY 3
  UNION ALL SELECT 'OnTimeAirlines', coalesce(airline, ''), NULL, NULL, NULL, count(*)::DOUBLE FROM v
   WHERE coalesce(cancelled, 0) = 0 GROUP BY 2
  UNION ALL SELECT 'TopAirlinesAndAirports', airline, airport, NULL, NULL, count(*)::DOUBLE FROM ends GROUP BY 2, 3
  UNION ALL SELECT 'FlightsByDayOfWeek', NULL, NULL, day_of_week, NULL, sum(coalesce(arrival_delay, 0))::DOUBLE / count(*) FROM v GROUP BY 4
  UNION ALL SELECT 'DelayReasons', NULL, NULL, NULL, reason, n::DOUBLE FROM causes WHERE n > 0
  UNION ALL SELECT 'DelayPercents', NULL, NULL, NULL, reason,
         CASE WHEN sum(m) OVER () = 0 THEN 0.0 ELSE round(m * 100.0::DOUBLE / sum(m) OVER ())::DOUBLE END FROM causes
),
ranked AS (
  SELECT r.*, s.top, row_number() OVER (
    PARTITION BY r.metric_name
    ORDER BY CASE WHEN s."order" = 'asc' THEN r.measure ELSE -r.measure END, r.airline, r.airport, r.day, r.reason
  ) AS rank
  FROM reports r JOIN metric_store s USING (metric_name)
)
SELECT metric_name, rank::INT AS rank, airline, airport, day, reason, measure FROM ranked WHERE rank <= top
