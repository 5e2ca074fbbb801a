WITH latest AS (
    SELECT * FROM posts WHERE post_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY post_id ORDER BY collected_at DESC, message DESC NULLS LAST, account_id DESC NULLS LAST) = 1
), corpus AS (
    SELECT post_id AS doc, post_id::VARCHAR AS identifier, 'en' AS lang, message AS text
    FROM latest WHERE account_id IS NOT NULL AND length(message) <= 1000000
)
SELECT account_id, count(*) AS n_posts, count(*) FILTER (label = 'positive') AS n_positive,
    count(*) FILTER (label = 'negative') AS n_negative, sum(score)::BIGINT AS total_score
FROM {{corpus_sentiment}} JOIN latest ON post_id = doc
GROUP BY account_id
