-- uses: parsed_records
SELECT line_no, integers[1] AS movie_id, integers[2] AS tag_id, doubles[3] AS relevance
FROM parsed_records
WHERE file_name = 'genome-scores.csv' AND reason IS NULL
