-- uses: explode_genres, build_genres
SELECT movie_id, genre_id
FROM explode_genres
JOIN build_genres USING (genre_name)
