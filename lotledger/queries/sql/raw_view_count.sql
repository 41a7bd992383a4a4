SELECT count(*) AS raw_rows FROM {{load_raw_contracts}}
