WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY nif) AS contracts
    FROM (SELECT DISTINCT contract, nif_del_adjudicatario AS nif FROM {{identified_lots}})
    WHERE nif <> ''
)
SELECT
    a.nif AS nif_a,
    b.nif AS nif_b,
    count(*) AS shared_contracts,
    a.contracts AS contracts_a,
    b.contracts AS contracts_b
FROM members AS a JOIN members AS b USING (contract)
WHERE a.nif < b.nif
GROUP BY ALL
HAVING shared_contracts > 1
