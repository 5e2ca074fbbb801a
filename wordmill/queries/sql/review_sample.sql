WITH chosen AS (
    SELECT *, count(*) OVER (PARTITION BY type) AS n_in_type
    FROM {{nested_mentions}}
    QUALIFY row_number() OVER (PARTITION BY type ORDER BY sha256(identifier || ':' || start_char)) <= 25
)
SELECT identifier, text, type, start_char, end_char, right(left(body, start_char), least(40, greatest(
    length(body) - start_char + 40, 0))) AS left_context, substr(body, end_char + 1, 40) AS right_context, n_in_type
FROM chosen JOIN parsed_docs USING (doc_id)
