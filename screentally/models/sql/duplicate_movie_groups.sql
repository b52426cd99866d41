-- uses: clean_movies, first_links
WITH RECURSIVE listed AS (SELECT * FROM clean_movies LEFT JOIN first_links USING (movie_id)),
matches(one, other) AS (
    SELECT a.movie_id, b.movie_id FROM listed AS a JOIN listed AS b USING (imdb_id) WHERE imdb_id <> ''
    UNION
    SELECT a.movie_id, b.movie_id FROM listed AS a JOIN listed AS b USING (tmdb_id) WHERE tmdb_id <> ''
    UNION
    SELECT a.movie_id, b.movie_id
    FROM listed AS a
    JOIN listed AS b ON a.release_year = b.release_year AND lower(a.title) = lower(b.title)
    WHERE a.title <> ''
),
reachable(movie_id, target) AS (
    SELECT * FROM matches
    UNION
    SELECT movie_id, other FROM reachable JOIN matches ON one = target
)
SELECT movie_id, min(target) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY movie_id
HAVING group_size > 1
