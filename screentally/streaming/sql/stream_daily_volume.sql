-- uses: streamed_tenths
SELECT
    rating_date::DATE AS rating_day,
    count(*) FILTER (NOT is_late) AS ratings_count,
    (200 * sum(tenths) FILTER (NOT is_late) + ratings_count) // (2 * ratings_count) / 1000 AS avg_rating,
    count(*) FILTER (is_late) AS late_ratings
FROM streamed_tenths
GROUP BY rating_day
