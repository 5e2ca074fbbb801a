-- The tagged words of the enclosing query's table corpus.
WITH untagged AS (SELECT *, word_num > 1 AND lang IS DISTINCT FROM 'de' AS may_be_name FROM {{corpus_words}})
SELECT *, concat_ws('_', identifier, sentence_num, word_num) AS word_id FROM {{tagged_words}}
