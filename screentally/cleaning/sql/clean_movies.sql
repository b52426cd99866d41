-- uses: text_rules, first_movie_lines
SELECT
    movie_id,
    line_no,
    trim(regexp_replace(full_title, '\([0-9]{4}\)$', ''), blanks) AS title,
    CASE WHEN named_year BETWEEN 1888 AND 2030 THEN named_year END AS release_year
FROM (
    SELECT
        *,
        CASE WHEN title IS NULL OR list_contains(markers, title) THEN '' ELSE trim(title, blanks) END AS full_title,
        try_cast(regexp_extract(full_title, '\(([0-9]{4})\)$', 1) AS INT) AS named_year
    FROM first_movie_lines, text_rules
)
