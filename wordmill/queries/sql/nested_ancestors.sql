-- Each word of parsed_docs with every word that it reaches by following heads, itself included.
WITH RECURSIVE words AS MATERIALIZED {{nested_words}}, reached AS (
    SELECT doc_id, sentence_num, word_num, word_num AS ancestor, head AS ancestor_head FROM words
    UNION
    SELECT reached.doc_id, reached.sentence_num, reached.word_num, words.word_num, words.head
    FROM reached JOIN words
        ON words.doc_id = reached.doc_id AND words.sentence_num = reached.sentence_num AND words.word_num = ancestor_head
)
SELECT * FROM reached
