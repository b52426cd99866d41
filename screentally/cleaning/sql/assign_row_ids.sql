-- uses: clean_ratings, clean_tags
SELECT 'ratings' AS tbl, line_no, row_number() OVER (ORDER BY line_no) AS row_id FROM clean_ratings
UNION ALL
SELECT 'tags', line_no, row_number() OVER (ORDER BY line_no) FROM clean_tags
