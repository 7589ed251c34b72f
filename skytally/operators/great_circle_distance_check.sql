-- Reported route distances against the great-circle distance.
WITH valid AS (
  SELECT *, try(make_date(year, month, day)) AS flight_date
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND day_of_week IS NOT NULL AND flight_number IS NOT NULL
), v AS (SELECT * FROM valid WHERE flight_date IS NOT NULL), a AS (
  SELECT DISTINCT iata_code, latitude, longitude FROM airports WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), r AS (
  SELECT origin_airport, destination_airport, min(distance) AS min_distance, max(distance) AS max_distance
  FROM v WHERE distance IS NOT NULL GROUP BY 1, 2
), g AS (
  SELECT r.*, 2 * 3958.8 * asin(least(1.0, sqrt(
      pow(sin(radians(d.latitude - o.latitude) / 2), 2)
      + cos(radians(o.latitude)) * cos(radians(d.latitude)) * pow(sin(radians(d.longitude - o.longitude) / 2), 2)
  ))) AS computed_miles
  FROM r JOIN a o ON r.origin_airport = o.iata_code JOIN a d ON r.destination_airport = d.iata_code
)
SELECT origin_airport, destination_airport, min_distance, max_distance, computed_miles,
       CASE WHEN computed_miles = 0 THEN NULL ELSE (max_distance - computed_miles) / computed_miles END AS relative_gap
FROM g
