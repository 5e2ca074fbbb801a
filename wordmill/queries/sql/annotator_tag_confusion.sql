WITH words AS (SELECT * FROM {{nested_words}} WHERE doc_id IN (SELECT doc_id FROM parsed_tokens)),
    tokens AS (SELECT * FROM {{flat_words}} WHERE doc_id IN (SELECT doc_id FROM parsed_docs))
SELECT coalesce(words.upos, 'NONE') AS nested_upos, coalesce(tokens.upos, 'NONE') AS flat_upos, count(*) AS n_words
FROM words FULL JOIN tokens USING (doc_id, start_char, end_char)
GROUP BY ALL
