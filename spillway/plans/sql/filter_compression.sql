-- Routable messages that are plain (no compression key) or marked exactly gzip.
SELECT message_id, received_at,
       CASE WHEN map_contains(attributes, 'compression') THEN 'gzip' ELSE 'none' END AS codec,
       payload
FROM messages
WHERE attributes['dataset'] IS NOT NULL AND attributes['table'] IS NOT NULL
  AND (NOT map_contains(attributes, 'compression') OR attributes['compression'] = 'gzip')
