-- uses: parsed_records
SELECT line_no, integers[1] AS user_id, integers[2] AS movie_id, texts[3] AS tag, integers[4] AS epoch_s
FROM parsed_records
WHERE file_name = 'tags.csv' AND reason IS NULL
