WITH tokens AS (
    SELECT book_id, line_no, unnest(regexp_extract_all(lower(value), '[a-z0-9_]+')) AS word FROM book_lines
)
SELECT word, book_id, count(*) AS count, list_sort(list_distinct(list(line_no))) AS lines
FROM tokens GROUP BY word, book_id
