-- The words of the enclosing query's table corpus, with contractions replaced by their parts.
WITH parts AS (
    SELECT words.* EXCLUDE (word, word_num), expansion IS NOT NULL AS expanded,
        unnest(coalesce(expansion, [word])) AS word, generate_subscripts(coalesce(expansion, [word]), 1) AS part
    FROM {{corpus_words}} AS words
    LEFT JOIN (SELECT DISTINCT lang, form, expansion FROM cue_words WHERE kind = 'contraction') AS contraction
        ON contraction.lang = words.lang AND contraction.form = {{lower_case word}}
)
SELECT *, row_number() OVER (PARTITION BY doc, sentence_num ORDER BY token_num, part) AS word_num FROM parts
