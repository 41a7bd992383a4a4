WITH raw AS (FROM raw_contracts)
SELECT filename, row_number, fecha_del_contrato FROM {{cleaned_rows}}
