-- Saved on-time credits per (airline, airport) plus new flights.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL), b AS (
  SELECT * FROM v WHERE flight_date > (SELECT date_to FROM metric_store WHERE metric_name = 'TopAirlinesAndAirports') AND coalesce(departure_delay, 0) <= 0
), s AS (
  SELECT airline, airport, flights FROM report_state WHERE metric_name = 'TopAirlinesAndAirports'
  UNION ALL SELECT coalesce(airline, ''), coalesce(origin_airport, ''), 1 FROM b
  UNION ALL SELECT coalesce(airline, ''), coalesce(destination_airport, ''), 1 FROM b
)
SELECT coalesce(airline, '') AS airline, coalesce(airport, '') AS airport, coalesce(sum(flights), 0)::BIGINT AS count
FROM s GROUP BY 1, 2
