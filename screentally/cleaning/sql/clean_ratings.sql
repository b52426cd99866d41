SELECT
    line_no,
    user_id,
    movie_id,
    try_cast(rating::VARCHAR AS DECIMAL(3, 1))::DOUBLE AS rating,
    try(make_timestamp(epoch_s * 1000000)) AS rating_date
FROM (
    SELECT *
    FROM raw_ratings
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id, epoch_s ORDER BY line_no) = 1
)
WHERE user_id IS NOT NULL
    AND rating BETWEEN 0.5 AND 5
    AND epoch_s BETWEEN -62135596800 AND 253402300799
    AND movie_id IN (SELECT movie_id FROM raw_movies)
