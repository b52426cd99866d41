-- uses: genre_mentions
SELECT DISTINCT movie_id, genre_name
FROM genre_mentions
