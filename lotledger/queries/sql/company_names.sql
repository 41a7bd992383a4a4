SELECT nif_del_adjudicatario, facet_value AS adjudicatario
FROM {{company_profile_options}}
WHERE facet = 'name'
