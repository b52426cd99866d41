-- uses: streamed_tenths
SELECT
    window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, movie_id)::INT AS movie_rank,
    movie_id,
    count(*) AS ratings_count,
    (200 * sum(tenths) + count(*)) // (2 * count(*)) / 1000 AS avg_rating
FROM (
    SELECT *, (rating_date::DATE - days_before::INT)::TIMESTAMP AS window_start
    FROM streamed_tenths, range(7) AS offsets(days_before)
    WHERE NOT is_late
)
GROUP BY window_start, movie_id
QUALIFY movie_rank <= 10
