WITH RECURSIVE real AS (
    SELECT contract, nif_del_adjudicatario AS nif
    FROM {{identified_lots}}
    WHERE trim(nif, '0') <> ''
),
links AS (SELECT DISTINCT a.nif, b.nif AS other FROM real AS a JOIN real AS b USING (contract)),
reached (nif, hops) USING KEY (nif) AS (
    (SELECT nif, 0::BIGINT FROM real GROUP BY nif ORDER BY -count(*), nif LIMIT 1)
    UNION ALL
    SELECT DISTINCT other, hops + 1
    FROM reached JOIN links USING (nif)
    WHERE other NOT IN (SELECT nif FROM recurring.reached)
)
SELECT DISTINCT nif AS nif_del_adjudicatario, hops FROM real LEFT JOIN reached USING (nif)
