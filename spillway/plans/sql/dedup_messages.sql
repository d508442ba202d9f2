-- One row per dedup id: the first copy by received_at then message_id, and the copy count.
WITH k AS (
  SELECT *,
         CASE WHEN attributes['uniqueId'] IS NOT NULL THEN 'unique_id' ELSE 'message_id' END AS id_kind,
         coalesce(attributes['uniqueId'], message_id) AS dedup_id
  FROM messages
), r AS (
  SELECT *, row_number() OVER (PARTITION BY id_kind, dedup_id ORDER BY received_at, message_id) AS rn,
         count(*) OVER (PARTITION BY id_kind, dedup_id) AS copies
  FROM k
)
SELECT id_kind, dedup_id, message_id, topic, publish_time, received_at, attributes, payload, copies
FROM r WHERE rn = 1
