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
entities AS (
    SELECT DISTINCT lower(trim(entity)) AS entity FROM watchlist WHERE lower(trim(entity)) <> ''
)
SELECT s.book_id, s.sentence_no, e.entity FROM sentences s JOIN entities e ON contains(s.text, e.entity)
