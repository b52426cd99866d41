-- uses: text_rules, first_movie_lines
-- Each movie's first line in the dump and all its delivered lines, cleaned.
SELECT
    movie_id,
    line_no,
    delivered_at,
    {
        'title': trim(regexp_replace(full_title, '\([0-9]{4}\)$', ''), blanks),
        'release_year': CASE WHEN named_year BETWEEN 1888 AND 2030 THEN named_year END,
        'genres': list_sort(list_intersect([trim(piece, blanks) FOR piece IN pieces], vocabulary))
    } AS entry
FROM (
    SELECT
        *,
        CASE WHEN NOT list_contains(markers, title) THEN trim(title, blanks) ELSE '' END AS full_title,
        try_cast(regexp_extract(full_title, '\(([0-9]{4})\)$', 1) AS INT) AS named_year,
        string_split(CASE WHEN NOT list_contains(markers, genres) THEN genres ELSE '(no genres listed)' END, '|')
            AS pieces
    FROM (FROM first_movie_lines UNION ALL BY NAME FROM weekly_movies), text_rules
    WHERE movie_id IS NOT NULL
)
