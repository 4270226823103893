-- Every non-empty line of every download, with its fields as text, as dates and as numbers.
WITH files AS (
    SELECT layout, file_id, list_filter(
        regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n'),
        lambda line: line <> '') AS lines
    FROM (
        SELECT 'series' AS layout, * FROM series_files
        UNION ALL
        SELECT 'sheet', * FROM sheet_files
    )
),
numbered AS (
    SELECT layout, file_id, (generate_subscripts(lines, 1) - 1)::INT AS line_no,
        unnest(lines) AS line
    FROM files
),
split AS (
    SELECT layout, file_id, line_no, line, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: trim(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), ' ')) AS fields
    FROM numbered
)
SELECT *,
    list_transform(fields, lambda f: CASE
        WHEN regexp_full_match(f, '\d{4}-\d\d-\d\d') AND f >= '0001' THEN try_cast(f AS DATE)
    END) AS dates,
    list_transform(fields, lambda f: CASE
        WHEN regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(f AS DOUBLE)) THEN try_cast(f AS DOUBLE)
    END) AS numbers
FROM split
