WITH current_comments AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY comment_id
            ORDER BY retrieved_at DESC, score DESC NULLS LAST, body DESC NULLS LAST,
                     post_id DESC NULLS LAST, parent_id DESC NULLS LAST, forum DESC NULLS LAST,
                     author DESC NULLS LAST, created_utc DESC NULLS LAST) AS rn
        FROM comments)
    WHERE rn = 1
)
SELECT CAST(coalesce(sum(score), 0) AS BIGINT) AS total, min(score) AS min_score, max(score) AS max_score,
       arg_min(score, comment_id) FILTER (WHERE score IS NOT NULL) AS first_score
FROM current_comments
