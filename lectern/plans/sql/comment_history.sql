WITH versions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY comment_id, retrieved_at
            ORDER BY score DESC NULLS LAST, body DESC NULLS LAST, post_id DESC NULLS LAST, parent_id DESC NULLS LAST,
                     forum DESC NULLS LAST, author DESC NULLS LAST, created_utc DESC NULLS LAST) AS rn
        FROM comments)
    WHERE rn = 1
)
SELECT comment_id, post_id, parent_id, forum, author, created_utc, body, score, retrieved_at AS valid_from,
       lead(retrieved_at) OVER times AS valid_to,
       row_number() OVER times > 1 AND body IS DISTINCT FROM lag(body) OVER times AS body_changed
FROM versions WINDOW times AS (PARTITION BY comment_id ORDER BY retrieved_at)
