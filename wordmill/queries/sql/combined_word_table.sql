WITH words AS {{nested_words}}, owned AS (
    SELECT word_id, words.doc_id, sentence_num, word_num, mention.start_char, type
    FROM words JOIN {{nested_mentions}} AS mention
        ON mention.doc_id = words.doc_id AND words.start_char >= mention.start_char AND words.end_char <= mention.end_char
    QUALIFY row_number() OVER (PARTITION BY word_id ORDER BY mention.start_char) = 1
), tags AS (
    SELECT word_id, if(
        row_number() OVER (PARTITION BY doc_id, start_char ORDER BY sentence_num, word_num) = 1, 'B-', 'I-'
    ) || type AS tag
    FROM owned
)
SELECT words.word_id, words.word, words.lemma, words.upos, relation, head_id, heads.upos AS head_upos,
    features_Number, features_Tense, coalesce(tag, 'O') AS entity_tag
FROM words
JOIN {{nested_depparse_job}} USING (word_id)
JOIN {{nested_morphology_job}} USING (word_id)
LEFT JOIN tags USING (word_id)
LEFT JOIN words AS heads ON heads.word_id = head_id
