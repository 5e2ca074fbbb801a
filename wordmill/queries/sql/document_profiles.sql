SELECT doc_id, max(sentence_num) AS n_sentences, count(*) FILTER (is_word) AS n_words,
    count(DISTINCT {{lower_case lemma}}) FILTER (is_word) AS n_lemmas,
    avg((upos IN ('NOUN', 'PROPN', 'VERB', 'ADJ', 'ADV'))::INT) FILTER (is_word) AS lexical_density,
    avg(abs(token_index::BIGINT - head_index)) FILTER (is_word AND token_index != head_index) AS mean_distance
FROM (SELECT *, upos NOT IN ('PUNCT', 'SPACE') AS is_word FROM {{flat_words}})
GROUP BY doc_id
