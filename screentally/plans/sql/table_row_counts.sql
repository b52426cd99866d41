-- uses: database_reload
SELECT tbl, row_count
FROM database_reload
