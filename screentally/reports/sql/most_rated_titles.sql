-- uses: rated_movies
SELECT title, sum(total_ratings)::BIGINT AS cnt, sum(tenths_sum) / (10 * cnt) AS avg_rt
FROM rated_movies
GROUP BY title
ORDER BY cnt DESC, title
LIMIT 5
