SELECT
    filename,
    download_id,
    data_rows,
    CASE
        WHEN len(records) > 0 AND list_count(places) < 18 THEN 'bad_header'
        WHEN data_rows = 0 THEN 'empty'
        WHEN data_rows < 50000 THEN 'ok'
        ELSE 'over_cap'
    END AS status,
    if(status = 'bad_header', 0, data_rows) AS landed_rows
FROM {{opened_downloads}}
WHERE is_current
