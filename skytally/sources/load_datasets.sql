-- Each required manifest name with its first listed path and the dataset's row count.
WITH m AS (SELECT name, path, row_number() OVER () AS pos FROM file_manifest),
f AS (SELECT name, arg_min(path, pos) AS path FROM m GROUP BY name)
SELECT 'airlines' AS name, (SELECT path FROM f WHERE name = 'airlines') AS path, (SELECT count(*) FROM airlines)::BIGINT AS rows
UNION ALL SELECT 'airports', (SELECT path FROM f WHERE name = 'airports'), (SELECT count(*) FROM airports)::BIGINT
UNION ALL SELECT 'flights', (SELECT path FROM f WHERE name = 'flights'), (SELECT count(*) FROM flights)::BIGINT
