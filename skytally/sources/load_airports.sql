-- Airports with blank coordinates as 0.0 and blank text as the empty string.
SELECT coalesce(iata_code, '') AS iata_code, coalesce(airport, '') AS airport, coalesce(city, '') AS city,
       coalesce(state, '') AS state, coalesce(country, '') AS country,
       coalesce(latitude, 0.0) AS latitude, coalesce(longitude, 0.0) AS longitude
FROM airports
