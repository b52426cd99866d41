-- uses: text_rules
SELECT
    line_no,
    user_id,
    movie_id,
    lower(trim(tag, blanks)) AS tag,
    CASE WHEN epoch_s BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(epoch_s * 1000000) END AS tag_date
FROM (SELECT min(line_no) AS line_no, user_id, movie_id, tag, epoch_s FROM raw_tags GROUP BY ALL), text_rules
WHERE user_id IS NOT NULL
    AND NOT list_contains(markers, tag)
    AND trim(tag, blanks) <> ''
    AND movie_id IN (SELECT movie_id FROM raw_movies)
