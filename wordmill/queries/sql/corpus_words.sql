-- The words of the enclosing query's table corpus, numbered by sentence.
WITH marked AS (
    SELECT *, lag({{lower_case word}}) OVER (PARTITION BY doc ORDER BY token_num) AS previous FROM {{corpus_tokens}}
), judged AS (
    -- An attached closer is null here, so that it takes the verdict of the word before it.
    SELECT marked.*, CASE
        WHEN gap = '' AND word IN ('"', '”', '»', ')') THEN NULL
        ELSE word IN ('!', '?') OR word = '.' AND (gap != '' OR abbreviation.form IS NULL)
    END AS is_ending
    FROM marked
    LEFT JOIN (SELECT DISTINCT lang, form FROM cue_words WHERE kind = 'abbreviation') AS abbreviation
        ON abbreviation.lang = marked.lang AND abbreviation.form = previous
), opened AS (
    SELECT *, token_num = 1 OR contains(gap, chr(10))
        OR gap != '' AND lag(is_ending IGNORE NULLS) OVER (PARTITION BY doc ORDER BY token_num) AS opens
    FROM judged
), in_sentences AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY doc ORDER BY token_num) AS sentence_num FROM opened
)
SELECT doc, identifier, lang, token_num, sentence_num,
    row_number() OVER (PARTITION BY doc, sentence_num ORDER BY token_num) AS word_num, gap, word, start_char, end_char
FROM in_sentences
