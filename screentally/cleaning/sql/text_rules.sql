-- One row: the missing-value markers, the white space characters and the genre vocabulary.
SELECT
    ['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
     '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS markers,
    (SELECT string_agg(chr(code::INT), '')
     FROM range(1, 12289) AS codes(code)
     WHERE regexp_matches(chr(code::INT), '[\t-\r\x1c-\x1f\x85\pZ]')) AS blanks,
    ['Action', 'Adventure', 'Animation', 'Children', 'Comedy', 'Crime', 'Documentary', 'Drama', 'Fantasy',
     'Film-Noir', 'Horror', 'Musical', 'Mystery', 'Romance', 'Sci-Fi', 'Thriller', 'War', 'Western', 'IMAX',
     '(no genres listed)'] AS vocabulary
