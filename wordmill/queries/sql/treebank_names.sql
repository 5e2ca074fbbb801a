-- The mentions of the training sentences that consist of proper nouns, each with its most frequent type.
WITH words AS (
    SELECT *, starts_with(gold.entity_tag, 'I-')
        AND lag(gold.entity_tag, 1, 'O') OVER (PARTITION BY sentence_id ORDER BY word_num)
            IN (gold.entity_tag, 'B' || substr(gold.entity_tag, 2)) AS continues
    FROM {{treebank_words}} WHERE fold = 'train'
), runs AS (
    SELECT *, count_if(NOT continues) OVER in_order AS run,
        if(continues AND lag(gold.space_after) OVER in_order, ' ', '') AS gap
    FROM words WINDOW in_order AS (PARTITION BY sentence_id ORDER BY word_num)
), mentions AS (
    SELECT string_agg(gap || gold.form, '' ORDER BY word_num) AS phrase, arg_min(gold.entity_tag, word_num) AS tag
    FROM runs GROUP BY sentence_id, run HAVING starts_with(tag, 'B-') AND bool_and(gold.upos = 'PROPN')
)
SELECT phrase, substr(tag, 3) AS entity_type FROM mentions GROUP BY phrase, tag
QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY count(*) DESC, tag) = 1
