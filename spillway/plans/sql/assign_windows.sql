-- Epoch-aligned, half-open 10-second windows of publish time.
SELECT message_id, publish_time,
       make_timestamp((epoch_us(publish_time) // 10000000) * 10000000) AS window_start,
       make_timestamp((epoch_us(publish_time) // 10000000) * 10000000 + 10000000) AS window_end
FROM messages
