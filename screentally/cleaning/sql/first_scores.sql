-- uses: clean_genome_scores
SELECT *
FROM clean_genome_scores
QUALIFY row_number() OVER (PARTITION BY movie_id, tag_id ORDER BY line_no) = 1
