-- uses: clean_tags, clean_ratings
SELECT
    clean_tags.line_no AS tag_line_no,
    clean_ratings.line_no AS rating_line_no,
    user_id,
    movie_id,
    tag,
    rating,
    (epoch(tag_date) - epoch(rating_date))::BIGINT AS seconds_after
FROM clean_tags
JOIN clean_ratings USING (user_id, movie_id)
WHERE abs(seconds_after) <= 3600
