WITH events AS (
    SELECT file_id, unnest(json_transform(content, '[{"event_id":"BIGINT","kind":"VARCHAR","user":{"id":"BIGINT","name":"VARCHAR","home":{"city":"VARCHAR"}},"tags":["VARCHAR"],"ts":"VARCHAR","value":"DOUBLE","note":"VARCHAR"}]'), max_depth := 1) AS e
    FROM json_docs WHERE json_valid(content)
),
dated AS (
    SELECT list_distinct(list_filter(e.tags, lambda t: t IS NOT NULL)) AS tags, e.user.id AS id, e.value AS value,
           CASE WHEN regexp_full_match(e.ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                THEN TRY_CAST(replace(left(e.ts, 19), 'T', ' ') AS TIMESTAMP) END AS moment
    FROM events
),
tagged AS (SELECT unnest(CASE WHEN len(tags) > 0 THEN tags ELSE [NULL] END) AS tag, id, value, moment FROM dated)
SELECT tag, CAST(year(moment) AS INTEGER) AS year, CAST(month(moment) AS INTEGER) AS month,
       count(*) AS events, count(DISTINCT id) AS users, avg(value) AS avg_value
FROM tagged GROUP BY ALL
