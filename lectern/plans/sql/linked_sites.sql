WITH current_comments AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY comment_id
            ORDER BY retrieved_at DESC, score DESC NULLS LAST, body DESC NULLS LAST,
                     post_id DESC NULLS LAST, parent_id DESC NULLS LAST, forum DESC NULLS LAST,
                     author DESC NULLS LAST, created_utc DESC NULLS LAST) AS rn
        FROM comments)
    WHERE rn = 1
),
texts AS (
    SELECT 'post' AS kind, post_id AS id, forum, unnest([title, selftext, url]) AS text FROM posts
    UNION ALL SELECT 'comment', comment_id, forum, body FROM current_comments
),
places AS (SELECT *, unnest(range(1, length(text) + 1)) AS i FROM texts WHERE text LIKE '%://%'),
rests AS (
    SELECT kind, id, forum, substr(text, i) AS rest FROM places
    WHERE regexp_matches(substr(text, i, 8), '^[Hh][Tt][Tt][Pp][Ss]?://')
),
sites AS (SELECT kind, id, forum, rtrim(lower(regexp_extract(rest, '^[A-Za-z]+://([A-Za-z0-9.-]*)', 1)), '.') AS site FROM rests)
SELECT site, count(DISTINCT id) FILTER (WHERE kind = 'post') AS posts, count(DISTINCT id) FILTER (WHERE kind = 'comment') AS comments,
       count(DISTINCT forum) AS forums
FROM sites WHERE site <> '' GROUP BY site
