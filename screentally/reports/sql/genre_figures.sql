-- uses: genre_ratings
SELECT
    genre_name,
    count(*) AS total_ratings,
    sum(tenths) / count(*) AS mean_tenths,
    (200 * sum(tenths) + count(*)) // (2 * count(*)) / 1000 AS avg_rating,
    quantile_cont(tenths::DOUBLE, [0.25, 0.5, 0.75]) AS quartile_tenths,
    count(DISTINCT user_id) AS distinct_users,
    count(DISTINCT movie_id) AS movie_count
FROM genre_ratings
GROUP BY genre_name
