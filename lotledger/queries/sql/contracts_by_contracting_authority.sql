SELECT nif_del_adjudicatario, name, mart_rows AS value
FROM {{company_profiles}}
WHERE breakdown = 'authority'
