-- Rows, invalid rows, repeats and load range per delivered file.
WITH f AS (
  SELECT *, year IS NULL OR month IS NULL OR day IS NULL OR day_of_week IS NULL OR flight_number IS NULL
            OR try(make_date(year, month, day)) IS NULL AS invalid FROM flights
), d AS (SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM flights) GROUP BY 1)
SELECT f.source_file, count(*)::BIGINT AS rows, count(*) FILTER (WHERE invalid)::BIGINT AS invalid_rows,
       (count(*) - any_value(d.n))::BIGINT AS repeated_rows, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM f JOIN d USING (source_file) GROUP BY 1
