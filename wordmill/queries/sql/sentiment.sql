WITH corpus AS {{document_corpus}}
SELECT * EXCLUDE doc FROM {{corpus_sentiment}}
