-- uniqueId values used for two or more counters, with the counter of the copy deduplication keeps.
WITH u AS (
  SELECT *, attributes['uniqueId'] AS unique_id,
         CASE WHEN attributes['dataset'] IS NOT NULL AND attributes['table'] IS NOT NULL
              THEN attributes['dataset'] || '.' || attributes['table'] END AS counter_name
  FROM messages WHERE attributes['uniqueId'] IS NOT NULL
), kept AS (
  SELECT unique_id, counter_name AS kept_counter FROM u
  QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY received_at, message_id) = 1
), agg AS (
  SELECT unique_id, list_sort(list_distinct(list(counter_name))) AS counter_names,
         count(counter_name) AS rows
  FROM u GROUP BY unique_id
)
SELECT a.unique_id, a.counter_names, a.rows, k.kept_counter
FROM agg a JOIN kept k USING (unique_id)
WHERE len(a.counter_names) >= 2
