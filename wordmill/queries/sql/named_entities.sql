WITH corpus AS {{document_corpus}}
SELECT identifier, text, type, start_char, end_char FROM {{corpus_mentions}}
