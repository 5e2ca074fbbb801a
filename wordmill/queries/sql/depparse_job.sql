WITH corpus AS {{post_corpus}}
SELECT * FROM {{corpus_arcs}}
