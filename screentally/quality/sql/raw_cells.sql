-- uses: text_rules
-- Every raw row as a list of texts, with missing values as null. NaN is spelt as one of the markers.
SELECT name, [if(list_contains(markers, cell), NULL, cell) FOR cell IN cells] AS cells
FROM (
    SELECT 'movies', [movie_id::VARCHAR, title, genres] FROM raw_movies
    UNION ALL
    SELECT 'ratings', [user_id::VARCHAR, movie_id::VARCHAR, (rating + 0)::VARCHAR, epoch_s::VARCHAR] FROM raw_ratings
    UNION ALL
    SELECT 'tags', [user_id::VARCHAR, movie_id::VARCHAR, tag, epoch_s::VARCHAR] FROM raw_tags
    UNION ALL
    SELECT 'links', [movie_id, imdb_id, tmdb_id] FROM raw_links
    UNION ALL
    SELECT 'genome_tags', [tag_id::VARCHAR, tag] FROM raw_genome_tags
    UNION ALL
    SELECT 'genome_scores', [movie_id::VARCHAR, tag_id::VARCHAR, (relevance + 0)::VARCHAR] FROM raw_genome_scores
) AS raw_rows(name, cells), text_rules
