-- uses: genre_mentions
SELECT row_number() OVER (ORDER BY min([line_no, place]))::INT AS genre_id, genre_name
FROM genre_mentions
GROUP BY genre_name
