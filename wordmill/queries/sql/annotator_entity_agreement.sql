WITH shared AS (SELECT doc_id::VARCHAR AS identifier FROM parsed_docs SEMI JOIN parsed_tokens USING (doc_id)),
    ones AS (SELECT * FROM {{nested_entities_job}} SEMI JOIN shared USING (identifier)),
    twos AS (SELECT * FROM {{flat_entities_job}} SEMI JOIN shared USING (identifier) WHERE type IS NOT NULL),
    judged AS (
        SELECT one.type, false AS is_flat,
            bool_or(one.start_char = two.start_char AND one.end_char = two.end_char) AS is_exact
        FROM ones AS one
        LEFT JOIN twos AS two ON two.identifier = one.identifier AND two.type = one.type
            AND greatest(one.start_char, two.start_char) < least(one.end_char, two.end_char)
        GROUP BY one.identifier, one.start_char, one.type
        UNION ALL SELECT type, true, NULL FROM twos
    )
SELECT type, count(*) FILTER (NOT is_flat) AS n_nested, count(*) FILTER (is_flat) AS n_flat,
    count(*) FILTER (is_exact) AS n_exact, count(*) FILTER (NOT is_exact) AS n_overlap,
    2 * n_exact / (n_nested + n_flat) AS f1
FROM judged GROUP BY type
