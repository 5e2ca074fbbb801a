-- One numbered row per distinct token of parsed_tokens.
WITH opened AS (
    SELECT *, sent_start OR token_index = min(token_index) OVER (PARTITION BY doc_id) AS opens
    FROM (SELECT DISTINCT * FROM parsed_tokens)
), in_sentences AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY doc_id ORDER BY token_index) AS sentence_num FROM opened
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY doc_id, sentence_num ORDER BY token_index) AS word_num FROM in_sentences
)
SELECT * REPLACE (start_char::BIGINT AS start_char), doc_id::VARCHAR AS identifier, form AS word,
    concat_ws('_', doc_id, sentence_num, word_num) AS word_id, start_char + length(form) AS end_char
FROM numbered
