WITH raw AS {{load_raw_contracts}},
lots AS {{lots_of_raw_rows}}
FROM {{published_lots}}
