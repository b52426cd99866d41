-- uses: genre_figures
SELECT genre_name, total_ratings, avg_rating
FROM genre_figures
ORDER BY total_ratings DESC, genre_name
