-- uses: clean_tags, first_scores, clean_genome_tags
SELECT
    tag_id,
    tag,
    count(relevance) AS scored_movies,
    count(relevance) FILTER (is_tagged) AS tagged_movies,
    avg(relevance) FILTER (is_tagged) AS tagged_relevance,
    avg(relevance) FILTER (NOT is_tagged) AS other_relevance
FROM (
    SELECT
        *,
        EXISTS (
            SELECT 1 FROM clean_tags WHERE clean_tags.movie_id = scores.movie_id AND clean_tags.tag = lower(named.tag)
        ) AS is_tagged
    FROM clean_genome_tags AS named
    LEFT JOIN first_scores AS scores USING (tag_id)
)
GROUP BY tag_id, tag
