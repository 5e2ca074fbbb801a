WITH words AS {{nested_words}}
SELECT top.word_id, top.deprel AS relation, count(*) AS n_words, min(member.word_num) AS first_num,
    max(member.word_num) AS last_num, string_agg(member.word, ' ' ORDER BY member.word_num) AS phrase
FROM {{nested_ancestors}} AS reach
JOIN words AS member USING (doc_id, sentence_num, word_num)
JOIN words AS top ON top.doc_id = reach.doc_id AND top.sentence_num = reach.sentence_num AND top.word_num = ancestor
WHERE top.deprel IN ('nsubj', 'nsubj:pass', 'obj')
GROUP BY top.word_id, top.deprel
