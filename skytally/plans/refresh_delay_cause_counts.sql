-- Saved cause counts plus flights after the watermark.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL), b AS (SELECT * FROM v WHERE flight_date > (SELECT date_to FROM metric_store WHERE metric_name = 'DelayReasons')),
s AS (
  SELECT reason, flights FROM report_state WHERE metric_name = 'DelayReasons'
  UNION ALL SELECT 'AIR_SYSTEM_DELAY', count(*) FILTER (WHERE coalesce(air_system_delay, 0) > 0) FROM b
  UNION ALL SELECT 'SECURITY_DELAY', count(*) FILTER (WHERE coalesce(security_delay, 0) > 0) FROM b
  UNION ALL SELECT 'AIRLINE_DELAY', count(*) FILTER (WHERE coalesce(airline_delay, 0) > 0) FROM b
  UNION ALL SELECT 'LATE_AIRCRAFT_DELAY', count(*) FILTER (WHERE coalesce(late_aircraft_delay, 0) > 0) FROM b
  UNION ALL SELECT 'WEATHER_DELAY', count(*) FILTER (WHERE coalesce(weather_delay, 0) > 0) FROM b
)
SELECT reason, coalesce(sum(flights), 0)::BIGINT AS count FROM s GROUP BY 1 HAVING sum(flights) > 0
