WITH RECURSIVE tokens AS MATERIALIZED (
    SELECT DISTINCT doc_id, token_index::BIGINT AS token_index, head_index FROM parsed_tokens
), rooted AS (
    SELECT doc_id, token_index, token_index AS root_index, 0::BIGINT AS depth FROM tokens WHERE token_index = head_index
    UNION ALL
    SELECT tokens.doc_id, tokens.token_index, root_index, depth + 1
    FROM rooted JOIN tokens ON tokens.doc_id = rooted.doc_id AND tokens.head_index = rooted.token_index
    WHERE tokens.token_index != tokens.head_index
)
SELECT doc_id, token_index, root_index, depth FROM tokens LEFT JOIN rooted USING (doc_id, token_index)
