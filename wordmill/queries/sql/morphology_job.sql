WITH corpus AS {{post_corpus}}, analysed AS {{corpus_tagged_words}}
SELECT * FROM {{feature_columns}}
