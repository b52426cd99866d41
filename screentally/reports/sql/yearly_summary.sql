-- uses: yearly_rating_trends
SELECT rating_year AS yr, total_ratings AS total, avg_rating AS avg_r
FROM yearly_rating_trends
ORDER BY yr
