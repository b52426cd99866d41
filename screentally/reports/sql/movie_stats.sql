-- uses: rated_movies
SELECT
    movie_id,
    clean_movies.title,
    clean_movies.release_year,
    coalesce(total_ratings, 0) AS rating_count,
    exact_mean AS avg_rating,
    min_rating,
    max_rating
FROM clean_movies
LEFT JOIN rated_movies USING (movie_id)
