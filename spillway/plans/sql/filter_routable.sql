-- Routable messages: attributes name both a dataset and a table (non-null values).
SELECT message_id, topic, publish_time, received_at, attributes, payload
FROM messages
WHERE attributes['dataset'] IS NOT NULL AND attributes['table'] IS NOT NULL
