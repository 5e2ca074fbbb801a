WITH words AS (SELECT count(*) AS n_rows, count(DISTINCT identifier) AS n_identifiers FROM {{tokenize_words}})
SELECT 'ner' AS task, 'posts_rules_named_entities' AS table_name,
    count(*) AS n_rows, count(DISTINCT identifier) AS n_identifiers, 5::BIGINT AS n_columns
FROM {{named_entities_job}}
UNION ALL SELECT 'pos', 'posts_rules_part_of_speech', *, 10 FROM words
UNION ALL SELECT 'depparse', 'posts_rules_depparse', *, 15 FROM words
UNION ALL SELECT 'morphology', 'posts_rules_morphology', *, 21 FROM words
UNION ALL SELECT 'sentiment', 'posts_rules_sentiment', count(*), count(DISTINCT identifier), 5 FROM {{clean_documents}}
