-- uses: text_rules
SELECT tag_id, line_no, CASE WHEN NOT list_contains(markers, tag) THEN trim(tag, blanks) END AS tag
FROM raw_genome_tags, text_rules
WHERE tag_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tag_id ORDER BY line_no) = 1
