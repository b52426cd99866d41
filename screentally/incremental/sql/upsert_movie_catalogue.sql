-- uses: movie_records
SELECT
    movie_id,
    entry.title,
    entry.release_year,
    coalesce(array_to_string(entry.genres, '|'), '') AS genres,
    delivered_at AS updated_at,
    CASE WHEN original IS NULL THEN 'new' WHEN original IS DISTINCT FROM entry THEN 'changed' ELSE 'same' END AS status
FROM movie_records
LEFT JOIN (SELECT movie_id, entry AS original FROM movie_records WHERE delivered_at IS NULL) USING (movie_id)
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY delivered_at DESC NULLS LAST, line_no) = 1
