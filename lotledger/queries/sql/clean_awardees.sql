WITH raw AS (FROM raw_contracts)
SELECT filename, row_number, nif_del_adjudicatario, adjudicatario FROM {{cleaned_rows}}
