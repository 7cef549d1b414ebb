WITH RECURSIVE current_comments AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY comment_id
            ORDER BY retrieved_at DESC, score DESC NULLS LAST, body DESC NULLS LAST,
                     post_id DESC NULLS LAST, parent_id DESC NULLS LAST, forum DESC NULLS LAST,
                     author DESC NULLS LAST, created_utc DESC NULLS LAST) AS rn
        FROM comments)
    WHERE rn = 1
),
tree(comment_id, root_id, depth) AS (
    SELECT comment_id, comment_id, 0 FROM current_comments WHERE parent_id IS NULL
    UNION ALL
    SELECT c.comment_id, t.root_id, t.depth + 1 FROM current_comments c JOIN tree t ON c.parent_id = t.comment_id
),
depths AS (
    SELECT c.comment_id, c.post_id, t.depth
    FROM current_comments c LEFT JOIN tree t ON c.comment_id = t.comment_id
)
SELECT post_id, count(*) AS comments, count(*) FILTER (WHERE depth = 0) AS threads,
       CAST(max(depth) AS INTEGER) AS max_depth, avg(depth) AS avg_depth, count(*) FILTER (WHERE depth IS NULL) AS broken
FROM depths GROUP BY post_id
