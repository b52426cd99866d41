-- uses: rating_tenths, explode_genres
SELECT *
FROM rating_tenths
JOIN explode_genres USING (movie_id)
