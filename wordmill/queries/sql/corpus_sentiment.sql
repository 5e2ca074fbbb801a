-- The sentiment of each document of the enclosing query's table corpus.
SELECT doc, identifier, count(*) FILTER (words.score > 0) AS n_positive, count(*) FILTER (words.score < 0) AS n_negative,
    coalesce(sum(words.score), 0)::BIGINT AS score,
    CASE sign(sum(words.score)) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral' END AS label
FROM corpus LEFT JOIN {{corpus_scored_words}} AS words USING (doc)
GROUP BY doc, identifier
