WITH RECURSIVE real AS (
    SELECT nif_del_adjudicatario AS nif, adjudicatario, importe_total
    FROM awarded_lots
    WHERE trim(nif, '0') <> ''
),
names AS (SELECT DISTINCT nif, adjudicatario FROM real WHERE adjudicatario NOT IN ('', 'VARIOS')),
links AS (SELECT a.nif, b.nif AS other FROM names AS a JOIN names AS b USING (adjudicatario)),
reach (nif, origin) AS (
    SELECT nif, nif FROM real UNION SELECT other, origin FROM reach JOIN links USING (nif)
),
members AS (SELECT nif, min(origin) AS group_id, count(*) AS group_size FROM reach GROUP BY nif),
totals AS (
    SELECT group_id, count(*) AS group_lots, sum(importe_total)::DOUBLE AS group_total
    FROM real JOIN members USING (nif)
    GROUP BY group_id
)
SELECT * RENAME (nif AS nif_del_adjudicatario) FROM members JOIN totals USING (group_id)
