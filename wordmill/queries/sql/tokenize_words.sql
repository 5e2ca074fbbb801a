WITH corpus AS {{post_corpus}}
SELECT identifier, token_num, word, start_char, end_char FROM {{corpus_tokens}}
