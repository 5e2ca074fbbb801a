WITH analyses AS (
    SELECT lang, {{lower_case gold.form}} AS form, coalesce(gold.lemma, {{lower_case gold.form}}) AS lemma, gold.upos, gold.xpos,
        gold.feats, count(*) AS frequency
    FROM {{treebank_words}} WHERE fold = 'train' GROUP BY ALL
)
SELECT *, (sum(frequency) OVER same_form)::BIGINT AS n_words, count(*) OVER same_form AS n_analyses
FROM analyses
WINDOW same_form AS (PARTITION BY lang, form)
QUALIFY row_number() OVER (
    PARTITION BY lang, form ORDER BY frequency DESC, upos, lemma, xpos NULLS FIRST, feats NULLS FIRST) = 1
