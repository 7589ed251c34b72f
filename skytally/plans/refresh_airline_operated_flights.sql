-- Saved operated flights per airline plus flights after the watermark.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL), s AS (
  SELECT airline, flights FROM report_state WHERE metric_name = 'OnTimeAirlines'
  UNION ALL SELECT coalesce(airline, ''), 1 FROM v WHERE flight_date > (SELECT date_to FROM metric_store WHERE metric_name = 'OnTimeAirlines') AND coalesce(cancelled, 0) = 0
)
SELECT coalesce(airline, '') AS airline, coalesce(sum(flights), 0)::BIGINT AS count FROM s GROUP BY 1
