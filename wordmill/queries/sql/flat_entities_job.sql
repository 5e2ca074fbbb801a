WITH marked AS (
    SELECT DISTINCT *, start_char + length(form) AS end_char FROM parsed_tokens WHERE entity_iob IN ('B', 'I')
), linked AS (
    SELECT token.*, if(token.start_char > previous.end_char, ' ', '') AS gap,
        count(*) FILTER (previous.doc_id IS NULL) OVER (PARTITION BY token.doc_id ORDER BY token.token_index) AS mention
    FROM marked AS token
    LEFT JOIN marked AS previous ON previous.doc_id = token.doc_id AND previous.token_index = token.token_index - 1
        AND token.entity_iob = 'I' AND previous.entity_type IS NOT DISTINCT FROM token.entity_type
)
SELECT doc_id::VARCHAR AS identifier, string_agg(gap || form, '' ORDER BY token_index) AS text, entity_type AS type,
    arg_min(start_char, token_index)::BIGINT AS start_char, arg_max(end_char, token_index) AS end_char
FROM linked
GROUP BY doc_id, mention, entity_type
