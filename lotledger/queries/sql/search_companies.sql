SELECT
    search_id,
    row_number() OVER (
        PARTITION BY search_id ORDER BY -numero_contratos, adjudicatario, nif_del_adjudicatario
    ) AS rank_no,
    adjudicatario,
    nif_del_adjudicatario,
    format('/empresa/{}', nif_del_adjudicatario) AS company_link,
    importe_total,
    numero_contratos
FROM company_searches
JOIN {{all_companies}}
    ON lower(adjudicatario) LIKE '%' || lower(term) || '%'
    OR lower(nif_del_adjudicatario) LIKE lower(term) || '%'
WHERE trim(term, ' ') <> ''
QUALIFY rank_no <= 10
