-- Volume, cancellation, diversion, on-time and mean delay per airline.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL), f AS (
  SELECT *, arrival_delay IS NOT NULL AND coalesce(cancelled, 0) <> 1 AND coalesce(diverted, 0) <> 1 AS arrived FROM v
), s AS (
  SELECT coalesce(airline, '') AS airline, count(*) AS flights,
         count(*) FILTER (WHERE cancelled = 1) AS c, count(*) FILTER (WHERE diverted = 1) AS d,
         count(*) FILTER (WHERE arrived) AS arr, count(*) FILTER (WHERE arrived AND arrival_delay < 15) AS ot,
         sum(arrival_delay) FILTER (WHERE arrived) AS asum
  FROM f GROUP BY 1
)
SELECT s.airline, l.airline AS airline_name, flights::BIGINT AS flights, c::DOUBLE / flights AS cancel_rate,
       d::DOUBLE / flights AS divert_rate, CASE WHEN arr = 0 THEN NULL ELSE ot::DOUBLE / arr END AS on_time_rate,
       CASE WHEN arr = 0 THEN NULL ELSE asum::DOUBLE / arr END AS mean_arrival_delay
FROM s LEFT JOIN airlines l ON s.airline = l.iata_code
