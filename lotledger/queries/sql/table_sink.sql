WITH lots AS (
    SELECT
        * EXCLUDE (tipo_de_contrato, contract_id, anio_del_contrato),
        tipo_de_contrato, contract_id, anio_del_contrato
    FROM {{yearly_lots}}
)
FROM {{published_lots}}
