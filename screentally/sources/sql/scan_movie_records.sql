-- uses: parsed_records
SELECT line_no, integers[1] AS movie_id, texts[2] AS title, texts[3] AS genres
FROM parsed_records
WHERE file_name = 'movies.csv' AND reason IS NULL
