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
per_post AS (
    SELECT post_id, count(*) AS comments,
           count(*) FILTER (WHERE body IS NOT NULL AND body <> '[deleted]') AS live_comments,
           count(DISTINCT CASE WHEN body IS NOT NULL AND body <> '[deleted]' AND author <> '[deleted]' THEN author END) AS authors
    FROM current_comments GROUP BY post_id
)
SELECT p.post_id, p.title, CASE WHEN regexp_full_match(trim(p.score), '-?[0-9]+') THEN TRY_CAST(trim(p.score) AS BIGINT) END AS score_value,
       coalesce(c.comments, 0) AS comments, coalesce(c.live_comments, 0) AS live_comments, coalesce(c.authors, 0) AS authors
FROM posts p LEFT JOIN per_post c ON p.post_id = c.post_id
