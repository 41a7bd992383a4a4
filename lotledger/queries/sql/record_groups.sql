SELECT
    filename,
    contract_group_id,
    min(row_number) AS first_row,
    max(row_number) AS last_row,
    count(*) AS group_rows,
    min(titulo_del_contrato) AS titulo_del_contrato
FROM (
    SELECT
        *,
        count(titulo_del_contrato) OVER (PARTITION BY filename ORDER BY row_number)
            AS contract_group_id
    FROM raw_contracts
)
GROUP BY ALL
