-- uses: clean_ratings
-- Every delivered rating, with whether it is valid and whether it is the one that gets inserted.
SELECT
    *,
    is_valid
        AND NOT is_stored
        AND row_number() OVER (PARTITION BY is_valid, user_id, movie_id, epoch_s ORDER BY delivered_at, line_no) = 1
        AS is_inserted
FROM (
    SELECT
        *,
        coalesce(
            user_id IS NOT NULL
                AND rating BETWEEN 0.5 AND 5
                AND epoch_s BETWEEN -62135596800 AND 253402300799
                AND (
                    movie_id IN (SELECT movie_id FROM raw_movies)
                    OR delivered_at >= (SELECT min(delivered_at) FROM weekly_movies WHERE movie_id = sent.movie_id)
                ),
            false
        ) AS is_valid,
        EXISTS (
            SELECT 1
            FROM clean_ratings
            WHERE user_id = sent.user_id AND movie_id = sent.movie_id AND epoch(rating_date)::BIGINT = sent.epoch_s
        ) AS is_stored
    FROM weekly_ratings AS sent
)
