WITH words AS {{nested_words}}, members AS (
    SELECT words.doc_id, mention.start_char AS mention, entity, sentence_num, word_num, head, deprel
    FROM {{nested_mentions}} AS mention JOIN words
        ON words.doc_id = mention.doc_id AND words.start_char >= mention.start_char AND words.end_char <= mention.end_char
    WHERE type IN ('PERSON', 'ORG')
), anchors AS (
    SELECT * FROM members AS own
    ANTI JOIN members AS other ON other.doc_id = own.doc_id AND other.mention = own.mention
        AND other.sentence_num = own.sentence_num AND other.word_num = own.head AND other.word_num != own.word_num
    QUALIFY row_number() OVER (PARTITION BY doc_id, mention ORDER BY sentence_num, word_num) = 1
)
SELECT entity, anchors.deprel AS relation, {{lower_case verb.lemma}} AS verb_lemma, count(*) AS n_mentions,
    count(DISTINCT verb.doc_id) AS n_documents
FROM anchors JOIN words AS verb
    ON verb.doc_id = anchors.doc_id AND verb.sentence_num = anchors.sentence_num AND verb.word_num = anchors.head
WHERE verb.upos = 'VERB' AND verb.lemma IS NOT NULL
GROUP BY ALL
