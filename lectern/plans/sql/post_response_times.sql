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
live AS (
    SELECT *, CAST(year(DATE '1970-01-01' + CAST((e - ((e % 86400) + 86400) % 86400) // 86400 AS INTEGER)) AS INTEGER) AS year,
           CAST(month(DATE '1970-01-01' + CAST((e - ((e % 86400) + 86400) % 86400) // 86400 AS INTEGER)) AS INTEGER) AS month
    FROM (SELECT *, CASE WHEN regexp_full_match(trim(created_utc), '-?[0-9]+')
              AND TRY_CAST(trim(created_utc) AS BIGINT) BETWEEN -62135596800 AND 253402300799
         THEN TRY_CAST(trim(created_utc) AS BIGINT) END AS e FROM current_comments)
    WHERE body IS NOT NULL AND body <> '[deleted]'
),
waits AS (
    SELECT p.post_id, min(c.e - p.created_utc) AS wait FROM posts p JOIN live c USING (post_id)
    WHERE c.e >= p.created_utc AND (p.author IS NULL OR c.author IS NULL OR p.author = '[deleted]' OR p.author <> c.author)
    GROUP BY p.post_id
),
dated AS (
    SELECT forum, post_id, CASE WHEN created_utc BETWEEN -62135596800 AND 253402300799
        THEN DATE '1970-01-01' + CAST(floor(created_utc / 86400.0) AS INTEGER) END AS day FROM posts
)
SELECT forum, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, count(*) AS posts,
       count(wait) AS answered, median(wait) AS median_seconds
FROM dated LEFT JOIN waits USING (post_id) GROUP BY ALL
