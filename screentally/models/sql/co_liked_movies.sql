-- uses: clean_ratings
WITH fans AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS fan_count
    FROM clean_ratings
    GROUP BY user_id, movie_id
    HAVING arg_max(rating, rating_date) >= 4
)
SELECT
    movie_id,
    row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id)::INT AS neighbour_rank,
    other_movie_id,
    shared_fans,
    similarity
FROM (
    SELECT
        one.movie_id,
        other.movie_id AS other_movie_id,
        count(*) AS shared_fans,
        count(*) / (any_value(one.fan_count + other.fan_count) - count(*)) AS similarity
    FROM fans AS one
    JOIN fans AS other ON other.user_id = one.user_id AND other.movie_id <> one.movie_id
    WHERE one.fan_count >= 20 AND other.fan_count >= 20
    GROUP BY ALL
)
WHERE shared_fans >= 20
QUALIFY neighbour_rank <= 10
