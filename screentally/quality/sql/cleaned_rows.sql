-- uses: clean_movies, build_movie_genres, clean_links, clean_genome_tags, clean_genome_scores, assign_row_ids
-- The rows of all eight cleaned tables, each with its primary key and with its data columns as a list of texts.
SELECT *, 'movies' AS tbl, [movie_id] AS row_key, [movie_id::VARCHAR, title, release_year::VARCHAR] AS cells
FROM clean_movies
UNION ALL BY NAME
SELECT *, 'genres' AS tbl, [genre_id] AS row_key, [genre_id::VARCHAR, genre_name] AS cells
FROM build_genres
UNION ALL BY NAME
SELECT *, 'movie_genres' AS tbl, [movie_id, genre_id] AS row_key, [movie_id::VARCHAR, genre_id::VARCHAR] AS cells
FROM build_movie_genres
UNION ALL BY NAME
SELECT *, 'links' AS tbl, [movie_id] AS row_key, [movie_id::VARCHAR, imdb_id, tmdb_id] AS cells
FROM clean_links
UNION ALL BY NAME
SELECT *, 'genome_tags' AS tbl, [tag_id] AS row_key, [tag_id::VARCHAR, tag] AS cells
FROM clean_genome_tags
UNION ALL BY NAME
SELECT *, 'genome_scores' AS tbl, [movie_id, tag_id] AS row_key, row_key::VARCHAR[] || [relevance::VARCHAR] AS cells
FROM clean_genome_scores
UNION ALL BY NAME
SELECT *, [row_id] AS row_key, [user_id::VARCHAR, movie_id::VARCHAR, rating::VARCHAR, rating_date::VARCHAR] AS cells
FROM clean_ratings JOIN assign_row_ids USING (line_no)
WHERE tbl = 'ratings'
UNION ALL BY NAME
SELECT *, [row_id] AS row_key, [user_id::VARCHAR, movie_id::VARCHAR, tag, tag_date::VARCHAR] AS cells
FROM clean_tags JOIN assign_row_ids USING (line_no)
WHERE tbl = 'tags'
