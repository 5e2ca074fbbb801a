-- The entity mentions in the enclosing query's table corpus.
WITH RECURSIVE words AS MATERIALIZED (
    SELECT *, regexp_full_match(word, '[0-9][0-9.,]*') AS is_number FROM {{corpus_words}}
), phrases AS MATERIALIZED (
    SELECT DISTINCT phrase, entity_type, priority,
        regexp_extract_all(phrase, '[\t-\r\pZ]*(?:(?:[0-9](?:[.,][0-9])+|[\pL\pM\pN])+|[^\t-\r\pZ])') AS pieces
    FROM gazetteer
), expected AS MATERIALIZED (
    SELECT doc, start_char, phrase, entity_type, priority, token_num AS first_num,
        token_num + generate_subscripts(pieces, 1) - 1 AS token_num
    FROM words JOIN phrases ON word = pieces[1]
), listed AS (
    SELECT doc, expected.start_char, phrase, entity_type, priority
    FROM expected JOIN words USING (doc, token_num)
    GROUP BY ALL
    HAVING phrase = string_agg(if(token_num = first_num, '', gap) || word, '' ORDER BY token_num)
), attached AS (
    SELECT one.doc, one.start_char, one.word || two.word AS text, CASE
        WHEN one.word IN ('$', '€', '£') AND two.is_number THEN 'MONEY'
        WHEN one.is_number AND two.word = '%' THEN 'PERCENT'
    END AS type
    FROM words AS one JOIN words AS two ON two.doc = one.doc AND two.start_char = one.end_char
), candidates AS (
    SELECT doc, start_char, phrase AS text, entity_type AS type, priority FROM listed
    UNION ALL SELECT doc, start_char, text, type, NULL FROM attached WHERE type IS NOT NULL
    UNION ALL SELECT doc, start_char, word,
        if(regexp_full_match(word, '[0-9]{4}') AND word BETWEEN '1000' AND '2099', 'DATE', 'CARDINAL'), NULL
    FROM words WHERE is_number
), longest AS MATERIALIZED (
    SELECT doc, start_char, start_char + length(text) AS end_char, text, type
    FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY doc, start_char ORDER BY length(text) DESC, priority DESC NULLS LAST, type) = 1
), successors AS MATERIALIZED (
    SELECT one.doc, one.start_char, two.start_char AS next_start
    FROM longest AS one ASOF JOIN longest AS two ON two.doc = one.doc AND two.start_char >= one.end_char
), kept AS (
    -- A candidate that no earlier one reaches is kept, and so is the first one after the end of a kept one.
    (SELECT doc, start_char FROM longest QUALIFY start_char >= coalesce(max(end_char) OVER (
        PARTITION BY doc ORDER BY start_char ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))
    UNION
    SELECT doc, next_start FROM kept JOIN successors USING (doc, start_char)
)
SELECT doc, identifier, sentence_num, text, type, start_char, longest.end_char
FROM kept JOIN longest USING (doc, start_char) JOIN words USING (doc, start_char)
