-- uses: rating_tenths, clean_movies
SELECT *
FROM clean_movies
JOIN (
    SELECT
        movie_id,
        count(*) AS total_ratings,
        sum(tenths) AS tenths_sum,
        sum(tenths) / (10 * count(*)) AS exact_mean,
        (200 * sum(tenths) + count(*)) // (2 * count(*)) / 1000 AS avg_rating,
        stddev_samp(rating) AS deviation,
        min(rating) AS min_rating,
        max(rating) AS max_rating
    FROM rating_tenths
    GROUP BY movie_id
) USING (movie_id)
