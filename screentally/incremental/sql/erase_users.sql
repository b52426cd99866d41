-- uses: most_active_users, clean_movies, clean_ratings, clean_tags
WITH activity AS (
    SELECT *, user_id IN (SELECT user_id FROM most_active_users) AS erased
    FROM (SELECT user_id, movie_id, rating FROM clean_ratings UNION ALL SELECT user_id, movie_id, NULL FROM clean_tags)
)
SELECT
    movie_id,
    count(rating) FILTER (erased) AS erased_ratings,
    count(*) FILTER (erased AND rating IS NULL) AS erased_tags,
    count(rating) FILTER (NOT erased) AS rating_count,
    count(*) FILTER (NOT erased AND rating IS NULL) AS tag_count,
    avg(rating) FILTER (NOT erased) AS avg_rating,
    min(rating) FILTER (NOT erased) AS min_rating,
    max(rating) FILTER (NOT erased) AS max_rating
FROM clean_movies
LEFT JOIN activity USING (movie_id)
GROUP BY movie_id
