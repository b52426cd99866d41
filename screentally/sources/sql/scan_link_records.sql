-- uses: parsed_records
SELECT
    line_no,
    doubles[1] AS movie_key,
    CASE
        WHEN abs(movie_key) < 1e19 THEN try_cast(trunc(try_cast(trim(texts[1]) AS DECIMAL(38, 18))) AS BIGINT)
    END AS movie_id,
    texts[2] AS imdb_id,
    texts[3] AS tmdb_id
FROM parsed_records
WHERE file_name = 'links.csv' AND reason IS NULL
