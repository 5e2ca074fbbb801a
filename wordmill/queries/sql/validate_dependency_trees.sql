WITH rooted AS (
    SELECT doc_id, sentence_num, count(*) AS n_rooted FROM {{nested_ancestors}} WHERE ancestor_head = 0 GROUP BY ALL
)
SELECT doc_id, sentence_num, len(words) AS n_words,
    len(list_filter(words, lambda word: word.head = 0)) AS n_roots,
    len(list_filter(words, lambda word: word.head < 0 OR word.head > len(words))) AS n_bad_heads,
    len(words) - coalesce(n_rooted, 0) AS n_unrooted, n_roots = 1 AND n_unrooted = 0 AS is_tree
FROM {{nested_sentences}} LEFT JOIN rooted USING (doc_id, sentence_num)
