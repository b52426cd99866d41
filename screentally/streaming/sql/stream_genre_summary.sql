-- uses: streamed_tenths, explode_genres
SELECT
    genre_name,
    count(*) AS total_ratings,
    (200 * sum(tenths) + count(*)) // (2 * count(*)) / 1000 AS avg_rating,
    max(rating_date) AS last_rating_date
FROM streamed_tenths
JOIN explode_genres USING (movie_id)
GROUP BY genre_name
