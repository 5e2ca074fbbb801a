WITH corpus AS {{post_corpus}}, mentions AS {{corpus_mentions}}, classed AS (
    SELECT CASE
        WHEN message IS NULL THEN 'null_text' WHEN post_id IS NULL THEN 'null_id'
        WHEN length(message) > 1000000 THEN 'too_long' ELSE 'usable'
    END AS class
    FROM posts
)
SELECT count(*) AS rows_read,
    count(*) FILTER (class = 'null_text') AS null_text,
    count(*) FILTER (class = 'null_id') AS null_id,
    count(*) FILTER (class = 'too_long') AS too_long,
    count(*) FILTER (class = 'usable') - (SELECT count(*) FROM corpus) AS repeated,
    (SELECT count(*) FROM corpus) AS n_documents,
    (SELECT count(*) FROM corpus ANTI JOIN mentions USING (doc)) AS without_result,
    (SELECT count(*) FROM mentions) AS rows_written
FROM classed
