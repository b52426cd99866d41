-- uses: text_rules, first_movie_lines
SELECT movie_id, line_no, place, trim(piece, blanks) AS genre_name
FROM (
    SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (
        SELECT
            *,
            CASE
                WHEN genres IS NULL OR list_contains(markers, genres) THEN ['(no genres listed)']
                ELSE string_split(genres, '|')
            END AS pieces
        FROM first_movie_lines, text_rules
    )
)
WHERE list_contains(vocabulary, trim(piece, blanks))
