WITH latest AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY collected_at DESC, message DESC NULLS LAST) = 1
), corpus AS (
    SELECT post_id AS doc, post_id::VARCHAR AS identifier, 'en' AS lang, message AS text
    FROM latest WHERE post_id IS NOT NULL AND length(message) <= 1000000
)
SELECT identifier, sentence_num, word_num, word_id, word, lemma, upos, xpos, start_char, end_char
FROM {{corpus_tagged_words}}
