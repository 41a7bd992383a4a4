SELECT * EXCLUDE (folder, month)
FROM {{raw_versions}}
QUALIFY reload_id IS NOT DISTINCT FROM max(reload_id) OVER (PARTITION BY filename)
