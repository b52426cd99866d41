-- uses: clean_tags, clean_movies
SELECT
    movie_id,
    title,
    row_number() OVER (PARTITION BY movie_id ORDER BY count(*) DESC, tag)::INT AS tag_rank,
    tag,
    count(*) AS tag_count,
    count(DISTINCT user_id) AS distinct_users
FROM clean_tags
JOIN clean_movies USING (movie_id)
GROUP BY movie_id, title, tag
