-- uses: rating_tenths
WITH cohorts AS (
    SELECT user_id, min(rating_year) AS cohort_year, count(*) OVER (PARTITION BY min(rating_year)) AS cohort_users
    FROM rating_tenths
    GROUP BY user_id
)
SELECT
    cohort_year,
    rating_year,
    cohort_users,
    count(DISTINCT user_id) AS active_users,
    count(*) AS total_ratings,
    (20000 * active_users + cohort_users) // (2 * cohort_users) / 100 AS retention_pct
FROM rating_tenths
JOIN cohorts USING (user_id)
GROUP BY cohort_year, rating_year, cohort_users
