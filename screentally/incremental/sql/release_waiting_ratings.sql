WITH first_arrivals AS (
    FROM weekly_ratings
    WHERE user_id IS NOT NULL
        AND movie_id IS NOT NULL
        AND rating BETWEEN 0.5 AND 5
        AND epoch_s BETWEEN -62135596800 AND 253402300799
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id, epoch_s ORDER BY delivered_at, line_no) = 1
)
SELECT
    line_no,
    user_id,
    movie_id,
    rating::VARCHAR::DECIMAL(3, 1)::DOUBLE AS rating,
    make_timestamp(epoch_s * 1000000) AS rating_date,
    delivered_at,
    released_at
FROM first_arrivals
ANTI JOIN raw_movies USING (movie_id)
LEFT JOIN (SELECT movie_id, min(delivered_at) AS released_at FROM weekly_movies GROUP BY ALL) USING (movie_id)
WHERE released_at IS NULL OR released_at > delivered_at
