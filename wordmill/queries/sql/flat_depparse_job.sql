WITH words AS {{flat_words}}
SELECT word.identifier, word.sentence_num, word.word_num, word.word_id, word.word AS word_text,
    word.lemma AS word_lemma, word.start_char AS word_start_char, word.end_char AS word_end_char,
    word.deprel AS relation, if(head.sentence_num = word.sentence_num, head.word_num, 0)::VARCHAR AS head_num,
    concat_ws('_', word.identifier, word.sentence_num, head_num) AS head_id, head.word AS head_text,
    head.lemma AS head_lemma, head.start_char AS head_start_char, head.end_char AS head_end_char
FROM words AS word LEFT JOIN words AS head ON head.doc_id = word.doc_id AND head.token_index = word.head_index
