-- uses: clean_ratings, stream_ingest_ratings
SELECT user_id, movie_id, rating, rating_date, delivered_at
FROM (FROM clean_ratings UNION ALL BY NAME FROM stream_ingest_ratings)
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rating_date DESC, delivered_at NULLS FIRST) = 1
