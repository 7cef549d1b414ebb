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
sums AS (SELECT forum, CAST(coalesce(sum(score), 0) AS BIGINT) AS total FROM current_comments GROUP BY forum),
lo AS (SELECT forum, total FROM sums ORDER BY forum, total LIMIT 1),
hi AS (SELECT forum, total FROM sums ORDER BY forum DESC, total DESC LIMIT 1)
SELECT lo.forum AS min_forum, lo.total AS min_total, hi.forum AS max_forum, hi.total AS max_total
FROM (SELECT 1 AS one) o LEFT JOIN lo ON true LEFT JOIN hi ON true
