SELECT line_no, movie_id, tag_id, round(try_cast(relevance::VARCHAR AS DECIMAL(38, 30)), 8)::DOUBLE AS relevance
FROM (SELECT min(line_no) AS line_no, movie_id, tag_id, relevance FROM raw_genome_scores GROUP BY ALL)
WHERE relevance BETWEEN 0 AND 1
    AND movie_id IN (SELECT movie_id FROM raw_movies)
    AND tag_id IN (SELECT tag_id FROM raw_genome_tags)
