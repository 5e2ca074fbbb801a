SELECT lang, lemma, upos, count(*) AS n_words, count(DISTINCT identifier) AS n_identifiers,
    count(DISTINCT {{lower_case word}}) AS n_forms, count(*) * 1e6 / sum(count(*)) OVER (PARTITION BY lang) AS per_million
FROM {{tag_mixed_languages}} WHERE upos NOT IN ('PUNCT', 'SYM')
GROUP BY lang, lemma, upos
