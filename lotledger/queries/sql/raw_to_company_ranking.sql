WITH raw AS (FROM raw_contracts),
awarded_lots AS {{lots_of_raw_rows}}
FROM {{company_ranking}}
