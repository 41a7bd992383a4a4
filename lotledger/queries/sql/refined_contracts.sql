WITH raw AS (FROM raw_contracts),
lots AS {{lots_of_raw_rows}}
FROM {{published_lots}}
