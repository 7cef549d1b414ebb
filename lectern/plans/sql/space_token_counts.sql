WITH space_tokens AS (
    SELECT unnest(CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ' '), ' ') END) AS token
    FROM book_lines
)
SELECT token, count(*) AS count FROM space_tokens GROUP BY token
