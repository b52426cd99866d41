-- uses: judged_deliveries
SELECT *, ((SELECT count(*) FROM clean_ratings) + sum(inserted) OVER (ORDER BY delivered_at))::BIGINT AS table_rows
FROM (
    SELECT
        delivered_at,
        count(*) AS received,
        count(*) FILTER (NOT is_valid) AS invalid,
        count(*) FILTER (is_valid AND NOT is_inserted) AS duplicates,
        count(*) FILTER (is_inserted) AS inserted
    FROM judged_deliveries
    GROUP BY delivered_at
)
