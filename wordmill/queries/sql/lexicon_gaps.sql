WITH corpus AS (SELECT * FROM {{document_corpus}} WHERE lang IN (SELECT lang FROM lexicon)), counts AS (
    SELECT lang, {{lower_case word}} AS form, count(DISTINCT doc) AS n_documents, count(*) AS n_words
    FROM {{corpus_tokens}} WHERE regexp_matches(word, '^\pL') GROUP BY ALL
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY n_documents DESC, n_words DESC, form) AS rank_num,
    form, n_documents, n_words
FROM counts ANTI JOIN lexicon USING (lang, form)
QUALIFY rank_num <= 200
