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
tokens AS (SELECT *, regexp_extract_all(text, '[a-z0-9_]+') AS w FROM sentences WHERE regexp_matches(text, '[a-z0-9_]')),
size AS (SELECT count(*) AS s, avg(len(w)) AS l FROM tokens),
asked AS (
    SELECT phrase, unnest(list_distinct(regexp_extract_all(lower(phrase), '[a-z0-9_]+'))) AS word
    FROM (VALUES ('brave Orla'), ('never a kind word')) AS t(phrase)
),
held AS (
    SELECT book_id, sentence_no, word, count(*) AS t
    FROM (SELECT book_id, sentence_no, unnest(w) AS word FROM tokens) WHERE word IN (SELECT word FROM asked) GROUP BY ALL
),
weights AS (SELECT word, ln(1 + (any_value(s) - count(*) + 0.5) / (count(*) + 0.5)) AS weight FROM held, size GROUP BY word),
scores AS (
    SELECT phrase, book_id, sentence_no, any_value(text) AS text,
           round(sum(weight * 2.2 * t / (t + 0.3 + 0.9 * len(w) / l)), 6) AS score
    FROM asked JOIN held USING (word) JOIN weights USING (word) JOIN tokens USING (book_id, sentence_no), size
    GROUP BY phrase, book_id, sentence_no
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY phrase ORDER BY score DESC, book_id, sentence_no) AS rank FROM scores)
SELECT phrase, CAST(rank AS INTEGER) AS rank, book_id, sentence_no, text, score FROM ranked WHERE rank <= 10
