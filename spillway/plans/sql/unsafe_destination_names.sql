-- Routing name pairs where a name is empty or has characters outside [A-Za-z0-9_].
WITH r AS (
  SELECT attributes['dataset'] AS dataset, attributes['table'] AS table_name
  FROM messages
  WHERE attributes['dataset'] IS NOT NULL AND attributes['table'] IS NOT NULL
)
SELECT dataset, table_name,
       CASE WHEN dataset = '' OR table_name = '' THEN 'empty' ELSE 'bad_character' END AS problem,
       count(*) AS messages
FROM r
WHERE dataset = '' OR table_name = ''
   OR NOT regexp_full_match(dataset, '[A-Za-z0-9_]+') OR NOT regexp_full_match(table_name, '[A-Za-z0-9_]+')
GROUP BY dataset, table_name
