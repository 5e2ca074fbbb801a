WITH corpus AS {{multilingual_post_corpus}}, untagged AS (
    SELECT *, word_num > 1 AND lang != 'de' AS may_be_name FROM {{corpus_expanded_words}}
)
SELECT identifier, lang, sentence_num, word_num, concat_ws('_', identifier, sentence_num, word_num) AS word_id,
    word, lemma, upos, xpos, start_char, end_char
FROM {{tagged_words}}
