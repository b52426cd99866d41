-- uses: genre_ratings
SELECT
    genre_name,
    coalesce(rating_year, 0) AS rating_year,
    count(*) AS total_ratings,
    count(DISTINCT user_id) AS distinct_users,
    count(DISTINCT movie_id) AS distinct_movies,
    (200 * sum(tenths) + count(*)) // (2 * count(*)) / 1000 AS avg_rating
FROM (SELECT * FROM genre_ratings UNION ALL SELECT *, 'all' FROM rating_tenths)
GROUP BY GROUPING SETS ((genre_name, rating_year), (genre_name))
