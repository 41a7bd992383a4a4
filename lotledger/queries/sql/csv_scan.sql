FROM {{load_raw_contracts}}
