SELECT posted_day, type, entity, count(*) AS n_mentions, count(DISTINCT doc_id) AS n_documents
FROM {{nested_mentions}}
WHERE epoch_us(parsed_at) - epoch_us(posted_at) <= 7 * 24 * 3600 * 1000000::BIGINT
GROUP BY ALL
