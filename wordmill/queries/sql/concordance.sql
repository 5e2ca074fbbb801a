WITH corpus AS {{post_corpus}}
SELECT identifier, word_id, word, lemma, upos, start_char,
    coalesce(string_agg(word, ' ') OVER (
        PARTITION BY doc ORDER BY token_num ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), '') AS left_context,
    coalesce(string_agg(word, ' ') OVER (
        PARTITION BY doc ORDER BY token_num ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING), '') AS right_context
FROM {{corpus_tagged_words}}
QUALIFY lemma IN ('plan', 'support', 'say')
