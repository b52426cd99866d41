-- uses: table_widths, cleaned_rows
SELECT tbl, 'primary_key' AS rule, count(row_key) - count(DISTINCT row_key) AS violations
FROM table_widths
LEFT JOIN cleaned_rows USING (tbl)
GROUP BY tbl
UNION ALL
SELECT 'genres', 'unique_name', count(*) - count(DISTINCT genre_name) FROM build_genres
