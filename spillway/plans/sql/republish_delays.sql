-- Copies that are not their id's kept copy, by kind and arrival delay after the kept copy.
WITH k AS (
  SELECT *, coalesce(attributes['uniqueId'], message_id) AS dedup_id,
         attributes['uniqueId'] IS NOT NULL AS by_unique
  FROM messages
), r AS (
  SELECT *,
         row_number() OVER (PARTITION BY by_unique, dedup_id ORDER BY received_at, message_id) AS rn,
         first_value(message_id) OVER (PARTITION BY by_unique, dedup_id ORDER BY received_at, message_id) AS kept_id,
         first_value(received_at) OVER (PARTITION BY by_unique, dedup_id ORDER BY received_at, message_id) AS kept_at
  FROM k
), d AS (
  SELECT CASE WHEN message_id = kept_id THEN 'redelivery' ELSE 'republish' END AS kind,
         epoch_us(received_at) - epoch_us(kept_at) AS delay_us
  FROM r WHERE rn > 1
)
SELECT kind,
       CASE WHEN delay_us >= 3600000000 THEN '>=1h' WHEN delay_us >= 600000000 THEN '10m-1h'
            WHEN delay_us >= 60000000 THEN '1m-10m' WHEN delay_us >= 10000000 THEN '10s-1m'
            WHEN delay_us >= 1000000 THEN '1s-10s' ELSE '<1s' END AS bucket,
       count(*) AS copies
FROM d GROUP BY 1, 2
