WITH placed AS (
    SELECT DISTINCT doc_id, entity, min(sentence_num) AS sentence_num
    FROM {{nested_mentions}} JOIN {{nested_words}} USING (doc_id, start_char)
    WHERE type IN ('PERSON', 'ORG', 'GPE')
    GROUP BY doc_id, start_char, entity
)
SELECT one.entity AS entity_a, two.entity AS entity_b, count(*) AS n_sentences, count(DISTINCT doc_id) AS n_documents
FROM placed AS one JOIN placed AS two USING (doc_id, sentence_num)
WHERE one.entity < two.entity
GROUP BY ALL
