WITH analysed AS (SELECT * REPLACE (regexp_replace(feats, '(=[^|,]*),[^|]*', '\1', 'g') AS feats) FROM {{flat_words}})
SELECT * FROM {{feature_columns}}
