-- The ten counters with the most wire bytes after deduplication, with their share of all bytes.
WITH k AS (
  SELECT *, coalesce(attributes['uniqueId'], message_id) AS dedup_id,
         attributes['uniqueId'] IS NOT NULL AS by_unique
  FROM messages
), kept AS (
  SELECT * FROM k
  QUALIFY row_number() OVER (PARTITION BY by_unique, dedup_id ORDER BY received_at, message_id) = 1
), t AS (
  SELECT attributes['dataset'] || '.' || attributes['table'] AS counter_name,
         count(*) AS messages, CAST(sum(octet_length(payload)) AS BIGINT) AS bytes
  FROM kept
  WHERE attributes['dataset'] IS NOT NULL AND attributes['table'] IS NOT NULL
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY bytes DESC, counter_name) AS INTEGER) AS rank,
       counter_name, messages, bytes, bytes / sum(bytes) OVER () AS share
FROM t
QUALIFY rank <= 10
