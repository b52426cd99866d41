-- uses: table_widths, cleaned_rows
SELECT
    tbl,
    count(cells) AS row_count,
    column_count,
    coalesce(sum(column_count - list_count(cells)), 0)::BIGINT AS null_cells,
    count(cells) - count(DISTINCT cells) AS duplicate_rows
FROM table_widths
LEFT JOIN cleaned_rows USING (tbl)
GROUP BY tbl, column_count
