-- uses: user_figures, genre_ratings, clean_tags
SELECT
    user_id,
    coalesce(total_ratings, 0) AS total_ratings,
    coalesce(distinct_movies, 0) AS distinct_movies,
    coalesce(tag_rows, 0) AS tag_count,
    avg_rating,
    bias_vs_global,
    top_genre
FROM user_figures
LEFT JOIN (
    SELECT user_id, genre_name AS top_genre
    FROM genre_ratings
    GROUP BY user_id, genre_name
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre_name) = 1
) USING (user_id)
FULL JOIN (SELECT user_id, count(*) AS tag_rows FROM clean_tags GROUP BY user_id) USING (user_id)
