-- The words of at least ten rated training posts, of which 70% are positive (1) or negative (-1).
WITH corpus AS (
    SELECT rating_id AS doc, rating_id AS identifier, lang, message AS text, sentiment
    FROM rated_posts WHERE fold = 'train' AND sentiment IS NOT NULL
), uses AS (SELECT DISTINCT doc, {{lower_case word}} AS form FROM {{corpus_tokens}})
SELECT lang, form,
    CASE WHEN 10 * count_if(sentiment = 'positive') >= 7 * count(*) THEN 1
        WHEN 10 * count_if(sentiment = 'negative') >= 7 * count(*) THEN -1 END AS score
FROM uses JOIN corpus USING (doc) GROUP BY lang, form HAVING count(*) >= 10 AND score IS NOT NULL
