-- The dependency table of the enclosing query's table corpus, by nearest-head rules.
WITH words AS MATERIALIZED (
    SELECT *, if(upos = 'VERB', word_num, NULL) AS verb, if(upos IN ('NOUN', 'PROPN', 'PRON'), word_num, NULL) AS nominal
    FROM {{corpus_tagged_words}}
), governed AS (
    SELECT *, coalesce(min(verb) OVER sentence, min(nominal) OVER sentence, 1) AS root, CASE
        WHEN upos IN ('DET', 'ADJ', 'NUM', 'ADP') THEN min(nominal) OVER later
        WHEN upos IN ('AUX', 'PART', 'ADV') THEN min(verb) OVER later
        WHEN nominal IS NOT NULL THEN max(verb) OVER earlier
    END AS governor
    FROM words
    WINDOW sentence AS (PARTITION BY doc, sentence_num),
        earlier AS (PARTITION BY doc, sentence_num ORDER BY word_num),
        later AS (PARTITION BY doc, sentence_num ORDER BY word_num DESC)
)
SELECT word.identifier, word.sentence_num, word.word_num, word.word_id, word.word AS word_text,
    word.lemma AS word_lemma, word.start_char AS word_start_char, word.end_char AS word_end_char,
    CASE
        WHEN word.word_num = root THEN 'ROOT'
        WHEN word.nominal IS NOT NULL THEN if(governor IS NOT NULL, 'obj', if(word.word_num < root, 'nsubj', 'nmod'))
        ELSE coalesce(MAP {
            'DET': 'det', 'ADJ': 'amod', 'NUM': 'nummod', 'ADP': 'case', 'AUX': 'aux', 'PART': 'advmod',
            'ADV': 'advmod', 'PUNCT': 'punct', 'CCONJ': 'cc', 'SCONJ': 'mark', 'VERB': 'conj', 'INTJ': 'discourse'
        }[word.upos], 'dep')
    END AS relation,
    head.word_num::VARCHAR AS head_num, head.word_id AS head_id, head.word AS head_text, head.lemma AS head_lemma,
    head.start_char AS head_start_char, head.end_char AS head_end_char
FROM governed AS word
JOIN words AS head
    ON head.doc = word.doc AND head.sentence_num = word.sentence_num AND head.word_num = coalesce(governor, root)
