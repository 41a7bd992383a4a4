-- The lots of contracts that have more than a title to identify them.
SELECT *, [no_expediente, referencia, titulo_del_contrato] AS contract
FROM {{yearly_lots}}
WHERE coalesce(no_expediente, referencia) IS NOT NULL
