WITH analysed AS {{nested_words}}
SELECT * FROM {{feature_columns}}
