WITH declared AS (
    SELECT * REPLACE (coalesce({{lower_case lang}}, 'und') AS lang) FROM posts
), edited AS (
    SELECT lang, post_id FROM declared GROUP BY ALL HAVING count(DISTINCT message) > 1
)
SELECT lang, count(*) AS n_rows, count(*) - count(post_id) AS n_null_id, count(*) - count(message) AS n_null_text,
    count(*) FILTER (regexp_full_match(message, '[\t-\r\pZ]*')) AS n_blank,
    count(*) FILTER (length(message) > 1000000) AS n_too_long,
    (SELECT count(post_id) FROM edited WHERE edited.lang = declared.lang) AS n_edited_ids,
    max(length(message)) AS max_chars, lang IN (SELECT lang FROM lexicon) AS has_lexicon
FROM declared GROUP BY lang
