WITH judged AS (
    SELECT post_id::VARCHAR AS identifier, message AS text, make_timestamp(epoch_us(posted_at)) AS posted,
        CASE WHEN posted_at IS NULL OR posted_at > collected_at THEN 'undated'
            WHEN epoch_us(collected_at) - epoch_us(posted_at) > 7 * 24 * 3600 * 1000000::BIGINT THEN 'late'
            ELSE 'annotated' END AS status
    FROM posts WHERE post_id IS NOT NULL AND length(message) <= 1000000
), corpus AS (
    SELECT DISTINCT md5_number(concat_ws(':', identifier, epoch_us(posted), text)) AS doc, identifier, 'en' AS lang,
        text, posted
    FROM judged WHERE status = 'annotated'
)
SELECT corpus.identifier, sha256(text) AS text_sha256, posted AS posted_at, 'annotated' AS status, score, label
FROM corpus JOIN {{corpus_sentiment}} USING (doc)
UNION ALL
SELECT identifier, sha256(text), posted, status, NULL, NULL FROM judged WHERE status != 'annotated'
