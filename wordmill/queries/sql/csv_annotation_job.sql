WITH corpus AS {{comment_corpus}}
SELECT identifier, sentence_num, word_num, word_id, word, lemma, upos, xpos, start_char, end_char
FROM {{corpus_tagged_words}}
