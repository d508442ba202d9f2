-- Destination and byte-counter names of routable messages, names verbatim.
SELECT message_id, received_at,
       attributes['dataset'] AS dataset, attributes['table'] AS table_name,
       'lumen-data-prod:' || attributes['dataset'] || '.' || attributes['table'] AS destination,
       attributes['dataset'] || '.' || attributes['table'] AS counter_name
FROM messages
WHERE attributes['dataset'] IS NOT NULL AND attributes['table'] IS NOT NULL
