SELECT *
FROM raw_movies
WHERE movie_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no) = 1
