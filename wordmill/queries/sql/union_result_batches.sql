SELECT *, 'nested' AS origin FROM {{nested_entities_job}}
UNION ALL SELECT *, 'flat' FROM {{flat_entities_job}}
UNION ALL SELECT *, 'staged' FROM {{load_staged_results}}
