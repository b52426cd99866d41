SELECT *
FROM (
    VALUES
        ('movies', 3), ('genres', 2), ('movie_genres', 2), ('links', 3),
        ('genome_tags', 2), ('genome_scores', 3), ('ratings', 4), ('tags', 4)
) AS widths(tbl, column_count)
