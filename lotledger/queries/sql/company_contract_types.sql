SELECT nif_del_adjudicatario, facet_value AS tipo_de_contrato
FROM {{company_profile_options}}
WHERE facet = 'contract_type'
