SELECT message_id, regexp_extract_all(lower(message), '[a-z0-9_]+') AS tokens
FROM messages WHERE message IS NOT NULL AND label IS NOT NULL
