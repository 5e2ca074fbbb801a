WITH untagged AS (
    SELECT lang, gold.form AS word, gold.upos AS gold_upos, word_num > 1 AS may_be_name FROM {{treebank_words}}
), involved AS (
    SELECT lang, gold_upos, upos AS predicted, unnest(list_distinct([gold_upos, upos])) AS tag FROM {{tagged_words}}
)
SELECT lang, tag AS upos, count(*) FILTER (gold_upos = tag) AS n_gold, count(*) FILTER (predicted = tag) AS n_predicted,
    count(*) FILTER (gold_upos = predicted) AS n_correct, 2 * n_correct / (n_gold + n_predicted) AS f1
FROM involved GROUP BY lang, tag
