SELECT nif_del_adjudicatario, name, importe_total AS value
FROM {{company_profiles}}
WHERE breakdown = 'authority'
