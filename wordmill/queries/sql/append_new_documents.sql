WITH corpus AS {{post_corpus}}, early AS (
    SELECT DISTINCT md5_number(post_id || ':' || message) AS doc, 1 AS run_num
    FROM posts WHERE epoch_us(collected_at) < epoch_us(TIMESTAMP '2024-03-01')
)
SELECT identifier, n_positive, n_negative, score, label, coalesce(run_num, 2)::BIGINT AS run_num
FROM {{corpus_sentiment}} LEFT JOIN early USING (doc)
