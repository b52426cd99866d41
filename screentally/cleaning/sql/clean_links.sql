-- uses: text_rules, numeric_links
SELECT
    line_no,
    try_cast(trunc(exact_key) AS BIGINT) AS movie_id,
    CASE WHEN NOT list_contains(markers, imdb_id) THEN trim(imdb_id, blanks) ELSE '' END AS imdb_id,
    CASE WHEN NOT list_contains(markers, tmdb_id) THEN trim(tmdb_id, blanks) ELSE '' END AS tmdb_id
FROM numeric_links, text_rules
WHERE trunc(exact_key) IN (SELECT movie_id FROM raw_movies)
QUALIFY row_number() OVER (PARTITION BY exact_key ORDER BY line_no) = 1
