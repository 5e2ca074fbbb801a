WITH tokens AS (SELECT DISTINCT * FROM parsed_tokens WHERE lemma IS NOT NULL), counts AS (
    SELECT {{lower_case head.lemma}} AS head_lemma, word.deprel AS relation, {{lower_case word.lemma}} AS dependent_lemma,
        count(*) AS n_arcs
    FROM tokens AS word JOIN tokens AS head ON head.doc_id = word.doc_id AND head.token_index = word.head_index
    WHERE word.token_index != word.head_index AND head.upos IN ('NOUN', 'VERB')
        AND word.upos IN ('NOUN', 'PROPN', 'VERB', 'ADJ', 'ADV')
    GROUP BY ALL
), scored AS (
    SELECT *, 2 * n_arcs / (sum(n_arcs) OVER (PARTITION BY head_lemma, relation)
        + sum(n_arcs) OVER (PARTITION BY dependent_lemma, relation)) AS dice
    FROM counts
)
SELECT head_lemma, relation,
    row_number() OVER (PARTITION BY head_lemma, relation ORDER BY dice DESC, dependent_lemma) AS rank_num,
    dependent_lemma, n_arcs, dice
FROM scored WHERE n_arcs >= 2 QUALIFY rank_num <= 5
