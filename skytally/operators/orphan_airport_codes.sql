-- Airport codes used by flights but unknown to the airport dimension.
WITH u AS (
  SELECT origin_airport AS code, 1 AS d, 0 AS a FROM flights WHERE origin_airport IS NOT NULL
  UNION ALL SELECT destination_airport, 0, 1 FROM flights WHERE destination_airport IS NOT NULL
)
SELECT code, sum(d)::BIGINT AS departures, sum(a)::BIGINT AS arrivals FROM u
WHERE code NOT IN (SELECT iata_code FROM airports WHERE iata_code IS NOT NULL) GROUP BY 1
