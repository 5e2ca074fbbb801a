WITH RECURSIVE words AS MATERIALIZED (
    SELECT * FROM {{nested_words}}
    SEMI JOIN (SELECT * FROM {{validate_dependency_trees}} WHERE is_tree) USING (doc_id, sentence_num)
), ways AS (
    SELECT doc_id, sentence_num, word_num AS name_num, word_num, lemma, head, deprel, []::VARCHAR[] AS steps
    FROM words
    SEMI JOIN (SELECT * FROM {{nested_mentions}} WHERE type IN ('PERSON', 'ORG', 'GPE')) USING (doc_id, start_char)
    UNION ALL
    SELECT up.doc_id, up.sentence_num, name_num, up.word_num, up.lemma, up.head, up.deprel, steps || [ways.deprel]
    FROM ways JOIN words AS up ON up.doc_id = ways.doc_id AND up.sentence_num = ways.sentence_num AND up.word_num = ways.head
)
SELECT doc_id, sentence_num, one.name_num AS first_num, two.name_num AS second_num, word_num AS meeting_num,
    one.lemma AS meeting_lemma, len(one.steps) + len(two.steps) AS n_arcs,
    coalesce(array_to_string(one.steps, '>'), '') AS first_path, coalesce(array_to_string(two.steps, '>'), '') AS second_path
FROM ways AS one JOIN ways AS two USING (doc_id, sentence_num, word_num)
WHERE one.name_num < two.name_num
QUALIFY row_number() OVER (PARTITION BY doc_id, sentence_num, first_num, second_num ORDER BY n_arcs) = 1
