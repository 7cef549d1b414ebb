SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, post_id) AS INTEGER) AS rank, post_id, title, score, forum
FROM (SELECT post_id, title, CASE WHEN regexp_full_match(trim(score), '-?[0-9]+') THEN TRY_CAST(trim(score) AS BIGINT) END AS score, forum FROM posts)
ORDER BY score DESC NULLS LAST, post_id LIMIT 20
