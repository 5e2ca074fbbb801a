WITH corpus AS {{post_corpus}}
SELECT identifier, text, type, start_char, end_char FROM {{corpus_mentions}}
