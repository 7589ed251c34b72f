-- Carrier codes unknown to the airline dimension, with a normalised match flag.
WITH u AS (
  SELECT airline AS code, count(*)::BIGINT AS rows FROM flights WHERE airline IS NOT NULL GROUP BY 1
)
SELECT code, rows, upper(regexp_replace(code, '^\s+|\s+$', '', 'g')) IN (SELECT iata_code FROM airlines WHERE iata_code IS NOT NULL) AS normalised_match
FROM u WHERE code NOT IN (SELECT iata_code FROM airlines WHERE iata_code IS NOT NULL)
