WITH corpus AS {{post_corpus}}
SELECT identifier, sentence_num, count(*) AS n_words, min(start_char) AS start_char, max(end_char) AS end_char,
    string_agg(if(word_num = 1, '', gap) || word, '' ORDER BY word_num) AS sentence_text
FROM {{corpus_words}}
GROUP BY doc, identifier, sentence_num
