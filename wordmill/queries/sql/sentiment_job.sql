WITH corpus AS {{post_corpus}}
SELECT * EXCLUDE doc FROM {{corpus_sentiment}}
