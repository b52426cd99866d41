-- uses: load_rejects
WITH kept AS (SELECT * FROM cleaned_rows ANTI JOIN load_rejects USING (tbl, line_no))
SELECT *
FROM kept
WHERE tbl <> 'movie_genres' OR movie_id IN (SELECT movie_id FROM kept WHERE tbl = 'movies')
