-- uses: clean_ratings
-- With ratings as whole tenths, (200 * sum + n) // (2 * n) is their mean in thousandths, rounded half up.
SELECT *, round(rating * 10)::BIGINT AS tenths, year(rating_date)::INT AS rating_year
FROM clean_ratings
