WITH corpus AS {{document_corpus}}
SELECT identifier, sentence_num, word_num, word, expanded, start_char, end_char FROM {{corpus_expanded_words}}
