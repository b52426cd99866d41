-- uses: raw_cells
SELECT
    'raw_' || name AS tbl,
    count(cells) AS row_count,
    column_count,
    coalesce(sum(column_count - list_count(cells)), 0)::BIGINT AS null_cells,
    count(cells) - count(DISTINCT cells) AS duplicate_rows
FROM (
    VALUES ('movies', 3), ('ratings', 4), ('tags', 4), ('links', 3), ('genome_tags', 2), ('genome_scores', 3)
) AS widths(name, column_count)
LEFT JOIN raw_cells USING (name)
GROUP BY name, column_count
