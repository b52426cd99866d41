-- uses: text_rules, numeric_links
WITH audits(tbl, parent) AS (
    VALUES
        ('raw_ratings', 'movies'), ('raw_tags', 'movies'), ('raw_links', 'movies'), ('raw_genome_scores', 'movies'),
        ('raw_genome_scores', 'genome_tags'), ('raw_movies', 'genres')
),
mentions(tbl, parent, mention) AS (
    SELECT 'raw_ratings', 'movies', movie_id::VARCHAR FROM raw_ratings
    UNION ALL
    SELECT 'raw_tags', 'movies', movie_id::VARCHAR FROM raw_tags
    UNION ALL
    SELECT 'raw_links', 'movies', coalesce(trunc(exact_key)::VARCHAR, rough_key::VARCHAR)
    FROM numeric_links
    WHERE isfinite(rough_key)
    UNION ALL
    SELECT 'raw_genome_scores', 'movies', movie_id::VARCHAR FROM raw_genome_scores
    UNION ALL
    SELECT 'raw_genome_scores', 'genome_tags', tag_id::VARCHAR FROM raw_genome_scores
    UNION ALL
    SELECT 'raw_movies', 'genres', nullif(trim(unnest(string_split(genres, '|')), blanks), '')
    FROM raw_movies, text_rules
    WHERE NOT list_contains(markers, genres)
),
known(parent, mention, found) AS (
    SELECT 'movies', movie_id::VARCHAR, true FROM raw_movies
    UNION
    SELECT 'genome_tags', tag_id::VARCHAR, true FROM raw_genome_tags
    UNION
    SELECT 'genres', unnest(vocabulary), true FROM text_rules
)
SELECT
    tbl,
    parent,
    count(mention) AS checked,
    count(mention) FILTER (found IS NULL) AS violations,
    count(DISTINCT mention) FILTER (found IS NULL) AS unknown_keys
FROM audits
LEFT JOIN mentions USING (tbl, parent)
LEFT JOIN known USING (parent, mention)
GROUP BY tbl, parent
