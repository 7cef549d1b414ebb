WITH entities AS (
    SELECT DISTINCT lower(trim(entity)) AS entity FROM watchlist WHERE lower(trim(entity)) <> ''
)
SELECT book_id, line_no, CAST(i - 1 AS INTEGER) AS pos, ws[i] AS word
FROM (SELECT book_id, line_no, ws, generate_subscripts(ws, 1) AS i
      FROM (SELECT book_id, line_no, regexp_extract_all(lower(value), '[a-z0-9_]+') AS ws FROM book_lines))
WHERE ws[i] IN (SELECT entity FROM entities)
