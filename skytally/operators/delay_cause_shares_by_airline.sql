-- Each airline's split of cause minutes into whole percentages.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL), m AS (
  SELECT coalesce(airline, '') AS airline,
         coalesce(sum(air_system_delay), 0) AS a, coalesce(sum(security_delay), 0) AS s,
         coalesce(sum(airline_delay), 0) AS l, coalesce(sum(late_aircraft_delay), 0) AS c,
         coalesce(sum(weather_delay), 0) AS w
  FROM v GROUP BY 1
), u AS (
  SELECT airline, 'AIR_SYSTEM_DELAY' AS reason, a AS minutes, a + s + l + c + w AS t FROM m
  UNION ALL SELECT airline, 'SECURITY_DELAY', s, a + s + l + c + w FROM m
  UNION ALL SELECT airline, 'AIRLINE_DELAY', l, a + s + l + c + w FROM m
  UNION ALL SELECT airline, 'LATE_AIRCRAFT_DELAY', c, a + s + l + c + w FROM m
  UNION ALL SELECT airline, 'WEATHER_DELAY', w, a + s + l + c + w FROM m
)
SELECT airline, reason, minutes::BIGINT AS minutes,
       CASE WHEN t = 0 THEN 0.0 ELSE round(minutes * 100.0::DOUBLE / t)::DOUBLE END AS percent
FROM u
