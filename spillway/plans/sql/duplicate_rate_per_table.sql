-- Per counter: routable rows, and how many deduplication removes as redeliveries or re-publishes.
WITH k AS (
  SELECT *, coalesce(attributes['uniqueId'], message_id) AS dedup_id,
         attributes['uniqueId'] IS NOT NULL AS by_unique
  FROM messages
), r AS (
  SELECT *,
         row_number() OVER (PARTITION BY by_unique, dedup_id ORDER BY received_at, message_id) AS rn,
         first_value(message_id) OVER (PARTITION BY by_unique, dedup_id ORDER BY received_at, message_id) AS kept_id
  FROM k
)
SELECT attributes['dataset'] || '.' || attributes['table'] AS counter_name,
       count(*) AS rows,
       count(*) FILTER (WHERE rn > 1 AND message_id = kept_id) AS redeliveries,
       count(*) FILTER (WHERE rn > 1 AND message_id <> kept_id) AS republishes,
       (count(*) FILTER (WHERE rn > 1)) / count(*) AS rate
FROM r
WHERE attributes['dataset'] IS NOT NULL AND attributes['table'] IS NOT NULL
GROUP BY 1
