-- uses: rated_movies, explode_genres, first_links, movie_tag_counts, ranked_descriptors
SELECT
    movie_id,
    title,
    release_year,
    coalesce(genres, '') AS genres,
    coalesce(imdb_id, '') AS imdb_id,
    coalesce(tmdb_id, '') AS tmdb_id,
    coalesce(total_ratings, 0) AS rating_count,
    avg_rating,
    coalesce(tag_rows, 0) AS tag_count,
    top_tag,
    top_descriptor_id
FROM clean_movies
LEFT JOIN (
    SELECT movie_id, string_agg(genre_name, '|' ORDER BY genre_name) AS genres FROM explode_genres GROUP BY movie_id
) USING (movie_id)
LEFT JOIN first_links USING (movie_id)
LEFT JOIN (SELECT movie_id, total_ratings, avg_rating FROM rated_movies) USING (movie_id)
LEFT JOIN (SELECT movie_id, count(*) AS tag_rows FROM clean_tags GROUP BY movie_id) USING (movie_id)
LEFT JOIN (SELECT movie_id, tag AS top_tag FROM movie_tag_counts WHERE tag_rank = 1) USING (movie_id)
LEFT JOIN (
    SELECT movie_id, tag_id AS top_descriptor_id FROM ranked_descriptors WHERE descriptor_rank = 1
) USING (movie_id)
