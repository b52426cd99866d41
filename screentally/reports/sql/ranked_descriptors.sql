-- uses: first_scores, clean_movies, clean_genome_tags
SELECT
    movie_id,
    title,
    row_number() OVER (PARTITION BY movie_id ORDER BY relevance DESC, tag_id)::INT AS descriptor_rank,
    tag_id,
    tag,
    relevance
FROM first_scores
JOIN clean_movies USING (movie_id)
JOIN clean_genome_tags USING (tag_id)
