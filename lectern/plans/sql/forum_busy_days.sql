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
daily AS (
    SELECT forum, DATE '1970-01-01' + CAST(floor(e / 86400.0) AS INTEGER) AS day, count(*) AS n FROM live WHERE e IS NOT NULL GROUP BY ALL
),
spans AS (SELECT forum, min(day) AS first, max(day) AS last FROM daily GROUP BY forum),
calendar AS (SELECT forum, first, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM spans),
filled AS (SELECT forum, first, day, coalesce(n, 0) AS n FROM calendar LEFT JOIN daily USING (forum, day)),
measured AS (
    SELECT *, avg(n) OVER past AS expected, stddev_pop(n) OVER past AS spread FROM filled
    WINDOW past AS (PARTITION BY forum ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT forum, day, n AS comments, expected, spread FROM measured
WHERE day - first >= 28 AND n >= 5 AND n > expected + 3 * spread + 1e-9
