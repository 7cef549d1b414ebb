WITH pieces AS (
    SELECT book_id, line_no, string_split_regex(lower(value), '[.?!\r\n]') AS p FROM book_lines
),
starts AS (
    SELECT book_id, line_no, p,
           coalesce(sum(len(p)) OVER (PARTITION BY book_id ORDER BY line_no
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
    FROM pieces
),
sentences AS (
    SELECT book_id, CAST(start + i - 1 AS BIGINT) AS sentence_no, line_no, p[i] AS text
    FROM (SELECT *, generate_subscripts(p, 1) AS i FROM starts)
    WHERE p[i] <> ''
),
polar AS (SELECT term, CAST(weight AS BIGINT) AS weight FROM lexicon WHERE kind = 'polar' AND weight IS NOT NULL),
amps AS (SELECT term, CAST(weight AS BIGINT) AS weight FROM lexicon WHERE kind = 'intensifier' AND weight IS NOT NULL),
negators AS (SELECT DISTINCT term FROM lexicon WHERE kind = 'negator'),
scored_words AS (
    SELECT book_id, sentence_no, ws, generate_subscripts(ws, 1) AS i
    FROM (SELECT book_id, sentence_no, regexp_extract_all(replace(lower(text), 'n''t', ' not'), '[a-z0-9_]+') AS ws FROM sentences)
),
slots AS (
    SELECT w.book_id, w.sentence_no, p.weight AS pw, a.weight AS aw,
           CASE WHEN a.weight IS NULL THEN (CASE WHEN i > 1 THEN ws[i - 1] END)
                ELSE (CASE WHEN i > 2 THEN ws[i - 2] END) END AS neg_slot
    FROM scored_words w
    JOIN polar p ON p.term = ws[i]
    LEFT JOIN amps a ON a.term = (CASE WHEN i > 1 THEN ws[i - 1] END)
),
contribs AS (
    SELECT book_id, sentence_no,
           greatest(-2000000, least(2000000,
               CASE WHEN n.term IS NOT NULL THEN -(pw * coalesce(aw, 1000)) ELSE 2 * pw * coalesce(aw, 1000) END)) AS c
    FROM slots LEFT JOIN negators n ON n.term = neg_slot
),
sums AS (SELECT book_id, sentence_no, sum(c) AS total, count(*) AS n FROM contribs GROUP BY book_id, sentence_no),
scored AS (
    SELECT s.*,
           CASE WHEN c.n > 0 THEN CAST(c.total AS DOUBLE) / (c.n * 2000000.0) ELSE 0.0 END AS sentiment,
           CAST(coalesce(c.n, 0) AS INTEGER) AS n_matched
    FROM sentences s LEFT JOIN sums c ON s.book_id = c.book_id AND s.sentence_no = c.sentence_no
),
entities AS (
    SELECT DISTINCT lower(trim(entity)) AS entity FROM watchlist WHERE lower(trim(entity)) <> ''
),
entity_scores AS (SELECT s.book_id, s.sentence_no, s.sentiment, e.entity FROM scored s JOIN entities e ON contains(s.text, e.entity))
SELECT book_id, entity, avg(sentiment) AS avg_sentiment, count(*) AS sentences FROM entity_scores GROUP BY book_id, entity
