SELECT *, CASE WHEN regexp_full_match(trim(score), '-?[0-9]+') THEN TRY_CAST(trim(score) AS BIGINT) END AS score_value, (CASE WHEN regexp_full_match(trim(score), '-?[0-9]+') THEN TRY_CAST(trim(score) AS BIGINT) END) IS NOT NULL AS score_ok FROM posts
