WITH raw AS {{upsert_export_files}},
awarded_lots AS {{lots_of_raw_rows}}
FROM {{amount_per_company_and_year}}
