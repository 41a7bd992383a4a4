WITH page_selections AS (SELECT 0 AS selection_id, NULL::BIGINT[] AS contract_years),
stored (data_set, amount) AS (
    SELECT 'home_counts', importe_total FROM {{home_counts}}
    UNION ALL
    (SELECT 'random_companies', NULL FROM {{all_companies}} WHERE numero_contratos > 5 LIMIT 10)
    UNION ALL SELECT 'filter_options', NULL FROM {{filter_options}}
    UNION ALL
    SELECT replace(ranking, 'authority', 'contracting_authority') || '_ranking', importe_total
    FROM {{rankings_for_selections}}
    UNION ALL SELECT 'amounts_by_period', importe_total FROM {{amounts_by_period}}
    UNION ALL SELECT 'publication_type_series', total_importe FROM {{publication_type_series}}
    UNION ALL SELECT 'contract_type_series', total_importe FROM {{contract_type_series}}
    UNION ALL SELECT 'company_profile_options', NULL FROM {{company_profile_options}}
    UNION ALL SELECT 'company_profiles', importe_total FROM {{company_profiles}}
)
SELECT
    data_set,
    count(stored.data_set) AS row_count,
    sum(amount::DECIMAL(30, 2))::DOUBLE AS importe_total
FROM unnest([
    'home_counts', 'random_companies', 'filter_options', 'company_ranking',
    'contracting_authority_ranking', 'amounts_by_period', 'publication_type_series',
    'contract_type_series', 'company_profile_options', 'company_profiles'
]) AS data_sets (data_set)
LEFT JOIN stored USING (data_set)
GROUP BY data_set
