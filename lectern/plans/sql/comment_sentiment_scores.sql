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
polar AS (SELECT term, CAST(weight AS BIGINT) AS weight FROM lexicon WHERE kind = 'polar' AND weight IS NOT NULL),
amps AS (SELECT term, CAST(weight AS BIGINT) AS weight FROM lexicon WHERE kind = 'intensifier' AND weight IS NOT NULL),
negators AS (SELECT DISTINCT term FROM lexicon WHERE kind = 'negator'),
scored_words AS (
    SELECT comment_id, ws, generate_subscripts(ws, 1) AS i
    FROM (SELECT comment_id, regexp_extract_all(replace(lower(body), 'n''t', ' not'), '[a-z0-9_]+') AS ws FROM live)
),
slots AS (
    SELECT w.comment_id, p.weight AS pw, a.weight AS aw,
           CASE WHEN a.weight IS NULL THEN (CASE WHEN i > 1 THEN ws[i - 1] END)
                ELSE (CASE WHEN i > 2 THEN ws[i - 2] END) END AS neg_slot
    FROM scored_words w
    JOIN polar p ON p.term = ws[i]
    LEFT JOIN amps a ON a.term = (CASE WHEN i > 1 THEN ws[i - 1] END)
),
contribs AS (
    SELECT comment_id,
           greatest(-2000000, least(2000000,
               CASE WHEN n.term IS NOT NULL THEN -(pw * coalesce(aw, 1000)) ELSE 2 * pw * coalesce(aw, 1000) END)) AS c
    FROM slots LEFT JOIN negators n ON n.term = neg_slot
),
sums AS (SELECT comment_id, sum(c) AS total, count(*) AS n FROM contribs GROUP BY comment_id),
scored AS (
    SELECT s.*,
           CASE WHEN c.n > 0 THEN CAST(c.total AS DOUBLE) / (c.n * 2000000.0) ELSE 0.0 END AS sentiment,
           CAST(coalesce(c.n, 0) AS INTEGER) AS n_matched
    FROM live s LEFT JOIN sums c ON s.comment_id = c.comment_id
)
SELECT comment_id, year, month, sentiment, n_matched FROM scored
