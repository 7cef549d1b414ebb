WITH events AS (
    SELECT file_id, unnest(json_transform(content, '[{"event_id":"BIGINT","kind":"VARCHAR","user":{"id":"BIGINT","name":"VARCHAR","home":{"city":"VARCHAR"}},"tags":["VARCHAR"],"ts":"VARCHAR","value":"DOUBLE","note":"VARCHAR"}]'), max_depth := 1) AS e
    FROM json_docs WHERE json_valid(content)
)
SELECT file_id, e.event_id, e.kind, e.user, e.tags, e.ts, e.value, e.note FROM events
