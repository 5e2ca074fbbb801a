WITH entries AS (
    SELECT DISTINCT lang, {{lower_case gold.form}} AS form, gold.upos
    FROM {{treebank_words}} WHERE fold = 'train' AND gold.upos IN ('NOUN', 'VERB', 'ADJ', 'ADV')
), votes AS (
    SELECT lang, right(form, size) AS suffix, upos, count(*) AS n
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM entries) WHERE length(form) > size GROUP BY ALL
)
SELECT lang, suffix, first(upos ORDER BY n DESC, upos) AS upos, sum(n)::BIGINT AS n_entries, max(n) / sum(n) AS share
FROM votes GROUP BY lang, suffix HAVING sum(n) >= 5
