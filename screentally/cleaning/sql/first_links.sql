-- uses: clean_links
SELECT *
FROM clean_links
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no) = 1
