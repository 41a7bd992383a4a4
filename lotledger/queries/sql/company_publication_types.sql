SELECT nif_del_adjudicatario, facet_value AS tipo_de_publicacion
FROM {{company_profile_options}}
WHERE facet = 'publication_type'
