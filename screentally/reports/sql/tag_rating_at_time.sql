-- uses: clean_tags, rating_tenths
SELECT
    tag,
    count(*) AS uses,
    count(tenths) AS rated_uses,
    (200 * sum(tenths) + rated_uses) // (2 * rated_uses) / 1000 AS avg_rating
FROM (
    SELECT tagged.line_no, tag, arg_max(tenths, rating_date) AS tenths
    FROM clean_tags AS tagged
    LEFT JOIN rating_tenths AS rated
        ON rated.user_id = tagged.user_id AND rated.movie_id = tagged.movie_id AND rating_date <= tag_date
    GROUP BY ALL
)
GROUP BY tag
