-- The added row of nulls gives every column its overall row even if no file has any.
WITH raw AS (FROM {{load_raw_contracts}} UNION ALL BY NAME SELECT NULL AS filename),
cells AS (
    FROM raw
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (filename, row_number))))
)
SELECT
    filename,
    column_name,
    count(cell) AS value_count,
    CASE
        WHEN column_name = 'referencia' THEN 'string'
        WHEN bool_and(regexp_full_match(cell, '[-+]?\d{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '[-+]?\d+(\.\d+)?')) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM cells
GROUP BY column_name, ROLLUP (filename)
HAVING filename IS NOT NULL OR grouping(filename) = 1
