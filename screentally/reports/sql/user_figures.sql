-- uses: rating_tenths
-- A user's bias is exactly bias_numerator / bias_denominator.
SELECT
    *,
    (200 * all_tenths + all_ratings) // (2 * all_ratings) / 1000 AS global_avg_rating,
    tenths_sum * all_ratings - all_tenths * total_ratings AS bias_numerator,
    10 * total_ratings * all_ratings AS bias_denominator,
    sign(bias_numerator) * ((2000 * abs(bias_numerator) + bias_denominator) // (2 * bias_denominator)) / 1000
        AS bias_vs_global
FROM (
    SELECT
        user_id,
        count(*) AS total_ratings,
        count(DISTINCT movie_id) AS distinct_movies,
        sum(tenths) AS tenths_sum,
        (200 * sum(tenths) + count(*)) // (2 * count(*)) / 1000 AS avg_rating,
        min(rating) AS min_rating,
        max(rating) AS max_rating,
        min(rating_date) AS first_rating_date,
        max(rating_date) AS last_rating_date,
        sum(count(*)) OVER () AS all_ratings,
        sum(sum(tenths)) OVER () AS all_tenths
    FROM rating_tenths
    GROUP BY user_id
)
