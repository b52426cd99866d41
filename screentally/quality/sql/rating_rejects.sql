-- uses: clean_ratings
SELECT
    line_no,
    user_id,
    movie_id,
    CASE
        WHEN lowest_line_no < line_no THEN 'duplicate'
        WHEN user_id IS NULL OR movie_id IS NULL OR epoch_s IS NULL OR rating IS NULL OR isnan(rating)
            OR epoch_s NOT BETWEEN -62135596800 AND 253402300799 THEN 'missing_value'
        WHEN rating NOT BETWEEN 0.5 AND 5 THEN 'out_of_range'
        WHEN movie_id NOT IN (SELECT movie_id FROM raw_movies WHERE movie_id IS NOT NULL) THEN 'unknown_movie'
    END AS reason,
    nullif(lowest_line_no, line_no) AS first_line_no
FROM (SELECT *, min(line_no) OVER (PARTITION BY user_id, movie_id, epoch_s) AS lowest_line_no FROM raw_ratings)
WHERE line_no NOT IN (SELECT line_no FROM clean_ratings)
