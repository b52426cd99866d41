-- uses: text_rules
WITH layouts(file_name, kinds) AS (
    VALUES
        ('movies.csv', ['integer', 'text', 'text']),
        ('ratings.csv', ['integer', 'integer', 'double', 'integer']),
        ('tags.csv', ['integer', 'integer', 'text', 'integer']),
        ('links.csv', ['text', 'text', 'text']),
        ('genome-tags.csv', ['integer', 'text']),
        ('genome-scores.csv', ['integer', 'integer', 'double'])
),
split AS (
    SELECT *, regexp_extract_all(',' || csv_text, ',("(?:[^"]|"")*"|[^,"][^,]*|)', 1) AS pieces
    FROM csv_records
    LEFT JOIN layouts USING (file_name)
),
unquoted AS (
    SELECT *, [if(piece LIKE '"%', replace(piece[2:-2], '""', '"'), piece) FOR piece IN pieces] AS fields FROM split
),
present AS (
    SELECT *, [if(list_contains(markers, field), NULL, field) FOR field IN fields] AS texts FROM unquoted, text_rules
),
typed AS (
    SELECT
        *,
        [if(regexp_full_match(x, ' *[+-]?[0-9]+ *'), try_cast(x AS BIGINT), NULL) FOR x IN texts] AS integers,
        [
            if(regexp_full_match(x, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'), x::DOUBLE, NULL)
            FOR x IN texts
        ] AS doubles
    FROM present
)
SELECT
    *,
    CASE
        WHEN kinds IS NULL THEN 'unknown_file'
        WHEN coalesce(csv_text, '') = '' THEN 'empty'
        WHEN array_to_string(pieces, ',') <> csv_text THEN 'quoting'
        WHEN len(pieces) <> len(kinds) THEN 'field_count'
        WHEN list_bool_or([
            texts[i] IS NOT NULL
                AND (kinds[i] = 'integer' AND integers[i] IS NULL OR kinds[i] = 'double' AND doubles[i] IS NULL)
            FOR i IN generate_series(1, len(kinds))
        ]) THEN 'bad_number'
    END AS reason
FROM typed
