SELECT
    download_id,
    filename,
    data_rows,
    CASE WHEN data_rows = 0 THEN 'empty' WHEN data_rows < 50000 THEN 'ok' ELSE 'over_cap' END
        AS size_class,
    18 - list_count(places) AS missing_headers,
    len(list_filter(header, lambda field: NOT list_contains(expected, field))) AS extra_headers,
    len(list_filter(records, lambda fields: len(fields) < len(header))) AS short_rows,
    len(list_filter(records, lambda fields: len(fields) > len(header))) AS long_rows
FROM {{opened_downloads}}
