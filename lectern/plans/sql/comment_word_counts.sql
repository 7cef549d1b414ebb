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
)
SELECT word, count(*) AS count FROM (SELECT unnest(regexp_extract_all(lower(body), '[a-z0-9_]+')) AS word FROM live) GROUP BY word
