WITH words AS (
    SELECT word_id, lang, upos, count(*) OVER (PARTITION BY lang, upos) AS n_in_class FROM {{nested_words}}
), counts AS (
    SELECT lang, upos, replace(name, 'features_', '') AS feature, feature_value, n_in_class, count(*) AS n_words
    FROM (UNPIVOT {{nested_morphology_job}} ON COLUMNS('^features_') INTO NAME name VALUE feature_value)
    JOIN words USING (word_id)
    GROUP BY ALL
)
SELECT * EXCLUDE n_in_class, n_words / sum(n_words) OVER same_feature AS share,
    sum(n_words) OVER same_feature / n_in_class AS coverage
FROM counts WINDOW same_feature AS (PARTITION BY lang, upos, feature)
