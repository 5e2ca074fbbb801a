WITH words AS (SELECT *, if(deprel = 'root', word_num, head) AS head_num FROM {{nested_words}})
SELECT word.identifier, word.sentence_num, word.word_num, word.word_id, word.word AS word_text,
    word.lemma AS word_lemma, word.start_char AS word_start_char, word.end_char AS word_end_char,
    if(word.deprel = 'root', 'ROOT', word.deprel) AS relation, word.head_num::VARCHAR AS head_num,
    concat_ws('_', word.identifier, word.sentence_num, word.head_num) AS head_id, parent.word AS head_text,
    parent.lemma AS head_lemma, parent.start_char AS head_start_char, parent.end_char AS head_end_char
FROM words AS word
LEFT JOIN words AS parent
    ON parent.doc_id = word.doc_id AND parent.sentence_num = word.sentence_num AND parent.word_num = word.head_num
