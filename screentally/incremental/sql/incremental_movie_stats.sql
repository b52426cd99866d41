-- uses: judged_deliveries
SELECT
    movie_id,
    count(rating) AS rating_count,
    count(*) FILTER (added) AS added_ratings,
    avg(rating) AS avg_rating,
    min(rating) AS min_rating,
    max(rating) AS max_rating
FROM (SELECT movie_id FROM raw_movies UNION SELECT movie_id FROM weekly_movies)
LEFT JOIN (
    SELECT movie_id, rating, false AS added FROM clean_ratings
    UNION ALL
    SELECT movie_id, try_cast(rating::VARCHAR AS DECIMAL(3, 1))::DOUBLE, true FROM judged_deliveries WHERE is_inserted
) USING (movie_id)
WHERE movie_id IS NOT NULL
GROUP BY movie_id
