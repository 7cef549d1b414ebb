WITH entities AS (
    SELECT DISTINCT lower(trim(entity)) AS entity FROM watchlist WHERE lower(trim(entity)) <> ''
)
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(lower(value), '[a-z0-9_]+')) AS word FROM book_lines)
WHERE word IN (SELECT entity FROM entities)
GROUP BY word
