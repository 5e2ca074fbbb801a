-- The words of the enclosing query's table corpus, each with its polarity after negation.
SELECT doc, sentence_num, coalesce(polar.score, 0) * if(
    count(negator.form) OVER (
        PARTITION BY doc, sentence_num ORDER BY word_num ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
    ) > 0, -1, 1) AS score
FROM {{corpus_words}} AS words
LEFT JOIN (SELECT DISTINCT * FROM polarity) AS polar ON polar.lang = words.lang AND polar.form = {{lower_case word}}
LEFT JOIN (SELECT DISTINCT lang, form FROM cue_words WHERE kind = 'negator') AS negator
    ON negator.lang = words.lang AND negator.form = {{lower_case word}}
