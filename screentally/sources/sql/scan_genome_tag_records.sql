-- uses: parsed_records
SELECT line_no, integers[1] AS tag_id, texts[2] AS tag
FROM parsed_records
WHERE file_name = 'genome-tags.csv' AND reason IS NULL
