WITH shown AS (
    SELECT *, selection_id AS page
    FROM awarded_lots JOIN page_selections ON nif = nif_del_adjudicatario
    WHERE (contract_types IS NULL OR list_contains(contract_types, tipo_de_contrato))
        AND (publication_types IS NULL OR list_contains(publication_types, tipo_de_publicacion))
)
SELECT * RENAME (page AS selection_id) FROM {{profile_charts}}
