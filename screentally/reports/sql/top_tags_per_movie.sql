-- uses: movie_tag_counts
SELECT *
FROM movie_tag_counts
WHERE tag_rank <= 5
