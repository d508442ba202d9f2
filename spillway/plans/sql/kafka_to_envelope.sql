-- Envelopes made back from broker records: id topic/0/offset, offsets in arrival order.
SELECT topic || '/0/' || CAST(row_number() OVER (ORDER BY received_at, message_id) - 1 AS VARCHAR) AS message_id,
       publish_time,
       CASE WHEN attributes IS NULL OR cardinality(attributes) = 0 THEN NULL ELSE attributes END AS attributes,
       payload
FROM messages
