SELECT
    contract_id,
    count(*) AS lots,
    count(DISTINCT [no_expediente, referencia, titulo_del_contrato]) AS contracts,
    sum(importe_total)::DOUBLE AS importe_total
FROM awarded_lots
GROUP BY contract_id
HAVING lots > 1
