-- Deduplicated routable messages received more than one hour after their 10-second window closed.
WITH k AS (
  SELECT *, coalesce(attributes['uniqueId'], message_id) AS dedup_id,
         attributes['uniqueId'] IS NOT NULL AS by_unique
  FROM messages
), kept AS (
  SELECT * FROM k
  QUALIFY row_number() OVER (PARTITION BY by_unique, dedup_id ORDER BY received_at, message_id) = 1
), w AS (
  SELECT message_id, attributes['dataset'] || '.' || attributes['table'] AS counter_name,
         publish_time, received_at,
         (epoch_us(publish_time) // 10000000) * 10000000 + 10000000 AS end_us
  FROM kept
  WHERE attributes['dataset'] IS NOT NULL AND attributes['table'] IS NOT NULL
)
SELECT message_id, counter_name, publish_time, received_at, make_timestamp(end_us) AS window_end,
       epoch_us(received_at) - end_us AS lateness_us
FROM w
WHERE epoch_us(received_at) > end_us + 3600000000
