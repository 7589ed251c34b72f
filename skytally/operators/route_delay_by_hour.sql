-- Arrival performance per directed route and scheduled departure hour.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL),
h AS (
  SELECT *, CAST(substr(scheduled_departure, 1, 2) AS INT) AS hour,
         coalesce(cancelled, 0) <> 1 AND coalesce(diverted, 0) <> 1 AND arrival_delay IS NOT NULL AS arrived
  FROM v WHERE regexp_full_match(scheduled_departure, '[0-9]{4}') AND substr(scheduled_departure, 1, 2) <= '23'
)
SELECT coalesce(origin_airport, '') AS origin_airport, coalesce(destination_airport, '') AS destination_airport, hour,
       count(*)::BIGINT AS flights, count(*) FILTER (WHERE arrived)::BIGINT AS arrived,
       avg(arrival_delay) FILTER (WHERE arrived)::DOUBLE AS mean_arrival_delay,
       CASE WHEN count(*) FILTER (WHERE arrived) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE arrived AND arrival_delay >= 15)::DOUBLE / count(*) FILTER (WHERE arrived) END AS late_share
FROM h GROUP BY 1, 2, 3
