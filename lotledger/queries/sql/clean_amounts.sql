WITH raw AS (FROM raw_contracts),
lots AS (
    SELECT filename, row_number, presupuesto_de_licitacion, no_de_ofertas, COLUMNS('^importe_')
    FROM {{cleaned_rows}}
)
FROM {{published_lots}}
