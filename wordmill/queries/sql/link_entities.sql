WITH matches AS (
    SELECT identifier, start_char, text, type, entity_id, entity_type, priority,
        count(DISTINCT entity_id) OVER (PARTITION BY identifier, start_char) AS n_candidates
    FROM {{nested_mentions}} LEFT JOIN gazetteer ON {{lower_case phrase}} = entity
    WHERE type IN ('PERSON', 'ORG', 'GPE')
), judged AS (
    SELECT *, bool_or(n_candidates = 1) OVER (PARTITION BY identifier, entity_id) AS anchored FROM matches
)
SELECT identifier, start_char, text, type, n_candidates, entity_id
FROM judged
QUALIFY row_number() OVER (
    PARTITION BY identifier, start_char ORDER BY anchored DESC, entity_type = type DESC, priority DESC, entity_id) = 1
