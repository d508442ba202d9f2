-- Attribute keys with row counts, null values and distinct values; one row for null maps.
WITH e AS (
  SELECT unnest(map_entries(attributes)) AS kv FROM messages WHERE attributes IS NOT NULL
)
SELECT kv.key AS attr_key, count(*) AS rows,
       count(*) FILTER (WHERE kv.value IS NULL) AS null_values,
       count(DISTINCT kv.value) AS distinct_values
FROM e GROUP BY kv.key
UNION ALL
SELECT NULL, count(*), 0, 0 FROM messages WHERE attributes IS NULL HAVING count(*) > 0
