WITH stored AS (
    SELECT 'contracts_by_date' AS mart, * FROM {{contracts_by_date}}
    UNION ALL BY NAME SELECT 'all_companies' AS mart, * FROM {{all_companies}}
    UNION ALL BY NAME
    SELECT 'amount_per_company_and_year' AS mart, * FROM {{amount_per_company_and_year}}
    UNION ALL BY NAME
    SELECT 'amount_per_contracting_authority_and_year' AS mart, *
    FROM {{amount_per_contracting_authority_and_year}}
    UNION ALL BY NAME SELECT 'dims_per_company' AS mart, * FROM {{dims_per_company}}
    UNION ALL BY NAME SELECT 'dims_per_year' AS mart, * FROM {{dims_per_year}}
)
SELECT
    mart,
    count(numero_contratos) AS mart_rows,
    sum(importe_total::DECIMAL(30, 2))::DOUBLE AS importe_total,
    sum(numero_contratos)::BIGINT AS numero_contratos
FROM unnest([
    'contracts_by_date', 'all_companies', 'amount_per_company_and_year',
    'amount_per_contracting_authority_and_year', 'dims_per_company', 'dims_per_year'
]) AS marts (mart)
LEFT JOIN stored USING (mart)
GROUP BY mart
