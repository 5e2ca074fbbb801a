-- One row per word of parsed_docs.
SELECT doc_id, doc_id::VARCHAR AS identifier, lang, sentence_num, word_num,
    concat_ws('_', doc_id, sentence_num, word_num) AS word_id,
    found.form AS word, found.lemma, found.upos, found.xpos, found.feats, found.head, found.deprel,
    found.start_char::BIGINT AS start_char, found.end_char::BIGINT AS end_char
FROM (SELECT * EXCLUDE words, generate_subscripts(words, 1) AS word_num, unnest(words) AS found FROM {{nested_sentences}})
