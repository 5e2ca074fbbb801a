WITH corpus AS {{document_corpus}}
SELECT * FROM {{corpus_arcs}}
