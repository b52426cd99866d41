-- uses: cleaned_rows
-- Every domain rule against every row of its table. place is the column's place among the data columns.
WITH rules(tbl, place, column_name, rule, lowest, highest) AS (
    VALUES
        ('movies', 1, 'movie_id', 'required', NULL, NULL),
        ('movies', 2, 'title', 'required', NULL, NULL),
        ('genres', 1, 'genre_id', 'required', NULL, NULL),
        ('genres', 2, 'genre_name', 'required', NULL, NULL),
        ('movie_genres', 1, 'movie_id', 'required', NULL, NULL),
        ('movie_genres', 2, 'genre_id', 'required', NULL, NULL),
        ('links', 1, 'movie_id', 'required', NULL, NULL),
        ('genome_tags', 1, 'tag_id', 'required', NULL, NULL),
        ('genome_tags', 2, 'tag', 'required', NULL, NULL),
        ('genome_scores', 1, 'movie_id', 'required', NULL, NULL),
        ('genome_scores', 2, 'tag_id', 'required', NULL, NULL),
        ('genome_scores', 3, 'relevance', 'required', NULL, NULL),
        ('ratings', 1, 'user_id', 'required', NULL, NULL),
        ('ratings', 2, 'movie_id', 'required', NULL, NULL),
        ('ratings', 3, 'rating', 'required', NULL, NULL),
        ('ratings', 4, 'rating_date', 'required', NULL, NULL),
        ('tags', 1, 'user_id', 'required', NULL, NULL),
        ('tags', 2, 'movie_id', 'required', NULL, NULL),
        ('tags', 3, 'tag', 'required', NULL, NULL),
        ('tags', 4, 'tag_date', 'required', NULL, NULL),
        ('movies', 2, 'title', 'length', 0, 500),
        ('genres', 2, 'genre_name', 'length', 0, 100),
        ('links', 2, 'imdb_id', 'length', 0, 20),
        ('links', 3, 'tmdb_id', 'length', 0, 20),
        ('genome_tags', 2, 'tag', 'length', 0, 500),
        ('tags', 3, 'tag', 'length', 0, 500),
        ('ratings', 3, 'rating', 'range', 0.5, 5),
        ('genome_scores', 3, 'relevance', 'range', 0, 1)
)
SELECT
    tbl,
    line_no,
    place,
    column_name,
    rule,
    CASE rule
        WHEN 'required' THEN cells IS NOT NULL AND cells[place] IS NULL
        WHEN 'length' THEN length(cells[place]) > highest
        ELSE cells[place]::DOUBLE NOT BETWEEN lowest AND highest
    END AS broken
FROM rules
LEFT JOIN cleaned_rows USING (tbl)
