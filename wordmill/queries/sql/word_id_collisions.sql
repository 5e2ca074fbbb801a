WITH corpus AS (
    SELECT DISTINCT md5_number(conv_id || ':' || text) AS doc, conv_id::VARCHAR AS identifier, 'en' AS lang, text
    FROM conversations WHERE text IS NOT NULL
)
SELECT concat_ws('_', identifier, sentence_num, word_num) AS word_id, identifier,
    count(DISTINCT doc) AS n_documents, count(DISTINCT word) AS n_forms
FROM {{corpus_words}} GROUP BY ALL HAVING n_documents > 1
