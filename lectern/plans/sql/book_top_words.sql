SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (SELECT word, count(*) AS count
      FROM (SELECT unnest(regexp_extract_all(lower(value), '[a-z0-9_]+')) AS word FROM book_lines)
      GROUP BY word)
ORDER BY count DESC, word
LIMIT 20
