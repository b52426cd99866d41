-- uses: rated_movies
SELECT *, row_number() OVER (ORDER BY weighted_rating DESC, total_ratings DESC, movie_id) AS overall_rank
FROM (
    SELECT
        movie_id,
        title,
        total_ratings,
        exact_mean AS avg_rating,
        (2000000 * numerator + denominator) // (2 * denominator) / 1000000 AS weighted_rating
    FROM (
        SELECT
            *,
            tenths_sum * sum(total_ratings) OVER () + 500 * sum(tenths_sum) OVER () AS numerator,
            10 * (total_ratings + 500) * sum(total_ratings) OVER () AS denominator
        FROM rated_movies
    )
)
