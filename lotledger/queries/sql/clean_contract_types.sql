WITH raw AS (FROM raw_contracts)
SELECT
    filename,
    row_number,
    coalesce(cleaned_type, 'Desconocido') AS cleaned_type,
    coalesce(category, cleaned_type, 'Desconocido') AS tipo_de_contrato
FROM {{cleaned_rows}} LEFT JOIN {{type_synonyms}} USING (cleaned_type)
