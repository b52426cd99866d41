-- uses: domain_checks
SELECT tbl, column_name, rule, count(*) FILTER (broken) AS violations
FROM domain_checks
GROUP BY ALL
