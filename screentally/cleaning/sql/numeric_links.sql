-- The links whose key is a decimal number. exact_key is null if that number is far beyond 64 bits.
SELECT
    line_no,
    try_cast(trim(movie_id) AS DOUBLE) AS rough_key,
    try_cast(trim(movie_id) AS DECIMAL(38, 18)) AS exact_key,
    imdb_id,
    tmdb_id
FROM raw_links
WHERE regexp_full_match(movie_id, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
