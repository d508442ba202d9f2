-- Messages and wire bytes per counter and 10-second publish-time window, after deduplication.
WITH k AS (
  SELECT *, coalesce(attributes['uniqueId'], message_id) AS dedup_id,
         attributes['uniqueId'] IS NOT NULL AS by_unique
  FROM messages
), kept AS (
  SELECT * FROM k
  QUALIFY row_number() OVER (PARTITION BY by_unique, dedup_id ORDER BY received_at, message_id) = 1
)
SELECT attributes['dataset'] || '.' || attributes['table'] AS counter_name,
       make_timestamp((epoch_us(publish_time) // 10000000) * 10000000) AS window_start,
       make_timestamp((epoch_us(publish_time) // 10000000) * 10000000 + 10000000) AS window_end,
       count(*) AS messages, CAST(sum(octet_length(payload)) AS BIGINT) AS wire_bytes
FROM kept
WHERE attributes['dataset'] IS NOT NULL AND attributes['table'] IS NOT NULL
GROUP BY 1, 2, 3
