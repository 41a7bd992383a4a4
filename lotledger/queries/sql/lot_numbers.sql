WITH raw AS (FROM raw_contracts)
SELECT
    filename,
    row_number,
    lote,
    md5(concat(
        no_expediente, '|', referencia, '|', titulo_del_contrato, '|',
        nif_del_adjudicatario, '|', lote
    )) AS contract_id
FROM {{completed_rows}}
