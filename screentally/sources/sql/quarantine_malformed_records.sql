-- uses: parsed_records
SELECT line_no, file_name, csv_text, reason
FROM parsed_records
WHERE reason IS NOT NULL
