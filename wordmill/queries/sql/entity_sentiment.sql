WITH corpus AS {{post_corpus}}, named AS (
    SELECT DISTINCT doc, sentence_num, type, text FROM {{corpus_mentions}} WHERE type IN ('PERSON', 'ORG', 'GPE')
), sentences AS (
    SELECT doc, sentence_num, sum(score) AS score FROM {{corpus_scored_words}} GROUP BY ALL
)
SELECT type, text, count(*) AS n_sentences, count(*) FILTER (score > 0) AS n_positive,
    count(*) FILTER (score < 0) AS n_negative, avg(score) AS mean_score
FROM named JOIN sentences USING (doc, sentence_num)
GROUP BY type, text
