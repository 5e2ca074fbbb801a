-- The enclosing query's table untagged (lang, word, may_be_name) with lemma, upos, xpos and feats.
WITH entries AS (
    SELECT * FROM lexicon QUALIFY row_number() OVER (PARTITION BY lang, form ORDER BY frequency DESC, entry_id) = 1
), rules AS (
    SELECT form, rule.*
    FROM (SELECT DISTINCT lang, {{lower_case word}} AS form FROM untagged) AS forms
    JOIN suffix_rules AS rule ON rule.lang = forms.lang AND ends_with(form, suffix) AND min_length <= length(form)
    QUALIFY row_number() OVER (PARTITION BY rule.lang, form ORDER BY length(suffix) DESC) = 1
), analysed AS (
    SELECT untagged.*, CASE
        WHEN entries.form IS NOT NULL THEN [entries.lemma, entries.upos, entries.xpos, entries.feats]
        WHEN regexp_matches(word, '^\pN') THEN [{{lower_case word}}, 'NUM']
        WHEN regexp_matches(word, '^\pP') THEN [{{lower_case word}}, 'PUNCT']
        WHEN NOT regexp_matches(word, '^\pL') THEN [{{lower_case word}}, 'SYM']
        WHEN may_be_name AND regexp_matches(word, '^\p{Lu}') THEN [word, 'PROPN']
        WHEN rules.form IS NOT NULL THEN
            [left(rules.form, length(rules.form) - length(suffix)) || replacement, rules.upos, rules.xpos, rules.feats]
        ELSE [{{lower_case word}}, 'NOUN']
    END AS analysis
    FROM untagged
    LEFT JOIN entries ON entries.lang = untagged.lang AND entries.form = {{lower_case word}}
    LEFT JOIN rules ON rules.lang = untagged.lang AND rules.form = {{lower_case word}}
)
SELECT * EXCLUDE analysis, analysis[1] AS lemma, analysis[2] AS upos, analysis[3] AS xpos, analysis[4] AS feats
FROM analysed
