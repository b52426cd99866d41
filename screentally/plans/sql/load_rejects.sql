-- uses: domain_checks
WITH own_faults AS (
    SELECT tbl, line_no, arg_min(column_name || ' ' || rule, place) AS own_fault
    FROM domain_checks
    WHERE broken
    GROUP BY ALL
),
judged AS (
    SELECT *, line_no > min(line_no) OVER (PARTITION BY tbl, row_key) AS repeats_key
    FROM cleaned_rows
    LEFT JOIN own_faults USING (tbl, line_no)
),
faulty AS (SELECT * FROM judged WHERE own_fault IS NOT NULL)
SELECT *
FROM (
    SELECT
        tbl,
        line_no,
        CASE
            WHEN own_fault IS NOT NULL THEN own_fault
            WHEN repeats_key THEN 'primary_key'
            WHEN movie_id IN (SELECT movie_id FROM faulty WHERE tbl = 'movies') THEN 'movie_id reference'
            WHEN tag_id IN (SELECT tag_id FROM faulty WHERE tbl = 'genome_tags') THEN 'tag_id reference'
        END AS rule
    FROM judged
)
WHERE rule IS NOT NULL
