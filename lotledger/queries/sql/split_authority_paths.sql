WITH raw AS (FROM raw_contracts)
SELECT filename, row_number, adjudicador_raiz, adjudicador FROM {{cleaned_rows}}
