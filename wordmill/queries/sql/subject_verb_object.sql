WITH words AS (SELECT *, concat_ws('_', doc_id, sentence_num, head) AS head_id FROM {{nested_words}})
SELECT verb.doc_id, verb.sentence_num, verb.word_num AS verb_num, actor.word_num AS actor_num,
    target.word_num AS target_num, actor.lemma AS actor_lemma, verb.lemma AS verb_lemma, target.lemma AS target_lemma,
    actor.deprel = 'obl:agent' AS passive,
    verb.word_id IN (SELECT head_id FROM words WHERE list_contains(string_split(feats, '|'), 'Polarity=Neg')) AS negated
FROM words AS verb
JOIN words AS actor ON actor.head_id = verb.word_id
JOIN words AS target ON target.head_id = verb.word_id
WHERE verb.upos = 'VERB' AND (
    actor.deprel = 'nsubj' AND target.deprel = 'obj' OR actor.deprel = 'obl:agent' AND target.deprel = 'nsubj:pass')
