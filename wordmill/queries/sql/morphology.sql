WITH corpus AS {{document_corpus}}, analysed AS {{corpus_tagged_words}}
SELECT * FROM {{feature_columns}}
