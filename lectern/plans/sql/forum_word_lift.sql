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
pairs AS (
    SELECT forum, word, count(*) AS count
    FROM (SELECT forum, unnest(regexp_extract_all(lower(body), '[a-z0-9_]+')) AS word FROM live)
    GROUP BY forum, word
),
per_forum AS (SELECT forum, sum(count) AS forum_words FROM pairs GROUP BY forum),
per_word AS (SELECT word, sum(count) AS word_total FROM pairs GROUP BY word),
all_words AS (SELECT sum(forum_words) AS all_words FROM per_forum),
scored AS (
    SELECT p.forum, p.word, p.count,
           (CAST(p.count AS DOUBLE) * a.all_words) / (CAST(f.forum_words AS DOUBLE) * w.word_total) AS lift
    FROM pairs p JOIN per_forum f ON p.forum = f.forum JOIN per_word w ON p.word = w.word, all_words a
    WHERE p.count >= 5
)
SELECT forum, rank, word, count, lift FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY forum ORDER BY lift DESC, count DESC, word) AS INTEGER) AS rank
    FROM scored)
WHERE rank <= 10
