SELECT post_id::VARCHAR AS identifier, sha256(message) AS text_sha256, length(message) AS n_chars,
    count(*) AS n_deliveries, make_timestamp(min(epoch_us(collected_at))) AS first_collected,
    make_timestamp(max(epoch_us(collected_at))) AS last_collected
FROM posts WHERE post_id IS NOT NULL AND length(message) <= 1000000
GROUP BY post_id, message
