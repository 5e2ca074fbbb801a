WITH checked AS (
    SELECT word_id, word, CASE
        WHEN start_char IS NULL OR end_char IS NULL THEN 'missing'
        WHEN start_char < 0 OR end_char <= start_char OR end_char > length(body) THEN 'out_of_range'
        WHEN substr(body, start_char + 1, end_char - start_char) != word THEN 'mismatch'
    END AS problem, if(problem = 'mismatch', substr(body, start_char + 1, end_char - start_char), NULL) AS found_text
    FROM {{nested_words}} JOIN parsed_docs USING (doc_id)
)
SELECT * FROM checked WHERE problem IS NOT NULL
