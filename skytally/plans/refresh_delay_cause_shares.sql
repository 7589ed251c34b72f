-- Saved cause minutes merged with new flights, shares recomputed.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL), b AS (SELECT * FROM v WHERE flight_date > (SELECT date_to FROM metric_store WHERE metric_name = 'DelayPercents')),
s AS (
  SELECT reason, minutes FROM report_state WHERE metric_name = 'DelayPercents'
  UNION ALL SELECT 'AIR_SYSTEM_DELAY', coalesce(sum(air_system_delay), 0) FROM b
  UNION ALL SELECT 'SECURITY_DELAY', coalesce(sum(security_delay), 0) FROM b
  UNION ALL SELECT 'AIRLINE_DELAY', coalesce(sum(airline_delay), 0) FROM b
  UNION ALL SELECT 'LATE_AIRCRAFT_DELAY', coalesce(sum(late_aircraft_delay), 0) FROM b
  UNION ALL SELECT 'WEATHER_DELAY', coalesce(sum(weather_delay), 0) FROM b
), m AS (SELECT reason, coalesce(sum(minutes), 0) AS minutes FROM s GROUP BY 1)
SELECT reason, CASE WHEN sum(minutes) OVER () = 0 THEN 0.0 ELSE round(minutes * 100.0::DOUBLE / sum(minutes) OVER ())::DOUBLE END AS percent
FROM m
