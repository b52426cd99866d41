-- uses: parsed_records
SELECT line_no, integers[1] AS user_id, integers[2] AS movie_id, doubles[3] AS rating, integers[4] AS epoch_s
FROM parsed_records
WHERE file_name = 'ratings.csv' AND reason IS NULL
