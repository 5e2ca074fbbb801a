-- The abbreviations and negators of the training sentences.
WITH words AS (SELECT lang, gold, gold.form[:-2] AS stem FROM {{treebank_words}} WHERE fold = 'train')
SELECT lang, {{lower_case stem}} AS form, 'abbreviation' AS kind FROM words WHERE regexp_full_match(gold.form, '\pL+\.')
UNION
SELECT lang, {{lower_case gold.form}}, 'negator' FROM words WHERE list_contains(split(gold.feats, '|'), 'Polarity=Neg')
