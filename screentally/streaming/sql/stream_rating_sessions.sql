-- uses: streamed_tenths
SELECT
    user_id,
    min(rating_date) AS session_start,
    max(rating_date) AS session_end,
    count(*) AS ratings_count,
    (200 * sum(tenths) + count(*)) // (2 * count(*)) / 1000 AS avg_rating
FROM (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY rating_date) AS sitting
    FROM (
        SELECT *, epoch(rating_date) - epoch(lag(rating_date) OVER (PARTITION BY user_id ORDER BY rating_date)) AS pause
        FROM streamed_tenths
        WHERE NOT is_late
    )
)
GROUP BY user_id, sitting
