WITH words AS (
    SELECT * FROM {{nested_words}} WHERE lemma IS NOT NULL AND upos != 'PUNCT'
), counts AS (
    SELECT one.lang, {{lower_case one.lemma}} AS first_lemma, {{lower_case two.lemma}} AS second_lemma, count(*) AS n_pairs
    FROM words AS one JOIN words AS two
        ON two.doc_id = one.doc_id AND two.sentence_num = one.sentence_num AND two.word_num = one.word_num + 1
    GROUP BY ALL
)
SELECT *, n_pairs * sum(n_pairs) OVER (PARTITION BY lang) / (
    sum(n_pairs) OVER (PARTITION BY lang, first_lemma) * sum(n_pairs) OVER (PARTITION BY lang, second_lemma)) AS lift
FROM counts QUALIFY n_pairs >= 5
