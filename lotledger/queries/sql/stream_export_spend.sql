WITH raw AS {{load_raw_contracts}},
awarded_lots AS {{lots_of_raw_rows}}
FROM {{dims_per_year}}
