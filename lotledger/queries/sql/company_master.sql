WITH RECURSIVE real AS (
    SELECT nif_del_adjudicatario AS nif, adjudicatario AS name, importe_total AS spent
    FROM awarded_lots
    WHERE trim(nif, '0') <> ''
),
ties AS (
    SELECT nif, 'name' AS kind, name AS tie FROM real WHERE name NOT IN ('', 'VARIOS')
    UNION
    SELECT nif, 'id', upper(nif).regexp_replace('[^A-Z0-9]', '', 'g') AS bare
    FROM real
    WHERE trim(bare, '0') <> ''
),
links AS (SELECT a.nif, b.nif AS other FROM ties AS a JOIN ties AS b USING (kind, tie)),
reach (nif, origin) AS (
    SELECT nif, nif FROM real UNION SELECT other, origin FROM reach JOIN links USING (nif)
),
counted AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY nif) AS id_lots,
        count(name) OVER (PARTITION BY company, name) AS name_lots
    FROM real JOIN (SELECT nif, min(origin) AS company FROM reach GROUP BY nif) USING (nif)
),
masters AS (
    SELECT
        company,
        first(nif ORDER BY -id_lots, nif) AS master_id,
        first(name ORDER BY -name_lots, name) AS master_name
    FROM counted
    GROUP BY company
)
SELECT
    nif AS nif_del_adjudicatario,
    count(*) AS lots,
    sum(spent)::DOUBLE AS importe_total,
    master_id,
    master_name
FROM counted JOIN masters USING (company)
GROUP BY ALL
