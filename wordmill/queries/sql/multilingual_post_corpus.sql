-- The posts as a corpus, each in the smallest lower-cased language among its rows.
SELECT md5_number(post_id || ':' || message) AS doc, post_id::VARCHAR AS identifier,
    coalesce(min({{lower_case lang}}), 'und') AS lang, message AS text
FROM posts WHERE post_id IS NOT NULL AND length(message) <= 1000000
GROUP BY post_id, message
