SELECT lang, one.relation, count(*) AS n_pairs,
    count(*) FILTER (one.head_start_char = two.head_start_char) AS n_same_head,
    count(*) FILTER (one.head_start_char = two.head_start_char AND one.relation = two.relation) AS n_same_arc,
    n_same_head / n_pairs AS head_agreement
FROM {{nested_depparse_job}} AS one
JOIN {{flat_depparse_job}} AS two USING (identifier, word_start_char, word_end_char)
JOIN parsed_docs ON doc_id::VARCHAR = identifier
GROUP BY lang, one.relation
