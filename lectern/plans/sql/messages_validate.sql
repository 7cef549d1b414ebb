SELECT message_id, split, message, lower(trim(label)) AS label
FROM messages WHERE message IS NOT NULL AND label IS NOT NULL
