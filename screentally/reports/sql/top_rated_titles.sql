-- uses: rating_tenths, clean_movies
SELECT title, count(*) AS total_ratings, (200 * sum(tenths) + count(*)) // (2 * count(*)) / 1000 AS avg_rating
FROM rating_tenths
JOIN clean_movies USING (movie_id)
GROUP BY title
HAVING total_ratings >= 200
ORDER BY avg_rating DESC, title
LIMIT 10
