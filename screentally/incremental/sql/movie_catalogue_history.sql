-- uses: movie_records
WITH first_lines AS (
    FROM movie_records
    QUALIFY row_number() OVER (PARTITION BY movie_id, delivered_at ORDER BY line_no) = 1
),
openers AS (
    FROM first_lines
    QUALIFY entry IS DISTINCT FROM lag(entry) OVER (PARTITION BY movie_id ORDER BY delivered_at NULLS FIRST)
)
SELECT
    movie_id,
    (row_number() OVER in_order)::INT AS version_no,
    entry.title,
    entry.release_year,
    coalesce(array_to_string(entry.genres, '|'), '') AS genres,
    delivered_at AS valid_from,
    lead(delivered_at) OVER in_order AS valid_to
FROM openers
WINDOW in_order AS (PARTITION BY movie_id ORDER BY delivered_at NULLS FIRST)
