WITH pieces AS (
    SELECT regexp_extract_all(piece, '[a-z0-9_]+') AS w
    FROM (SELECT unnest(string_split_regex(lower(value), '[.?!\r\n]')) AS piece FROM book_lines)
),
neighbours AS (SELECT w[i] AS first_word, w[i + 1] AS second_word FROM (SELECT w, unnest(range(1, len(w))) AS i FROM pieces)),
counts AS (SELECT first_word, second_word, CAST(count(*) AS DOUBLE) AS o FROM neighbours GROUP BY ALL),
totals AS (
    SELECT *, sum(o) OVER (PARTITION BY first_word) AS a, sum(o) OVER (PARTITION BY second_word) AS b, sum(o) OVER () AS n FROM counts
),
cells AS (
    SELECT first_word, second_word, o, a * b / n AS expected,
           unnest([o, a - o, b - o, n - a - b + o]) AS seen,
           unnest([a * b / n, a * (n - b) / n, (n - a) * b / n, (n - a) * (n - b) / n]) AS chance
    FROM totals WHERE o >= 5 AND o > a * b / n
)
SELECT first_word, second_word, CAST(o AS BIGINT) AS count, any_value(expected) AS expected,
       2 * sum(CASE WHEN seen > 0 THEN seen * ln(seen / chance) ELSE 0 END) AS strength
FROM cells GROUP BY first_word, second_word, o HAVING strength > 10.83
