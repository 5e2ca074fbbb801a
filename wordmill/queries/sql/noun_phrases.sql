WITH members AS (
    SELECT *, word_num - row_number() OVER (PARTITION BY doc_id, sentence_num ORDER BY word_num) AS run
    FROM {{nested_words}} WHERE upos IN ('ADJ', 'NOUN')
), terms AS (
    SELECT doc_id, lang, string_agg({{lower_case word}}, ' ' ORDER BY word_num) AS phrase
    FROM members GROUP BY doc_id, lang, sentence_num, run HAVING count(*) > 1 AND bool_or(upos = 'NOUN')
)
SELECT lang, phrase, count(*) AS n_mentions, count(DISTINCT doc_id) AS n_documents FROM terms GROUP BY ALL
