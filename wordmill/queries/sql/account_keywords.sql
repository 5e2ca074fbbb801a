WITH counts AS (
    SELECT account_id, {{lower_case lemma}} AS lemma, count(*) AS n_words
    FROM (SELECT DISTINCT * FROM parsed_tokens)
    WHERE upos IN ('NOUN', 'PROPN') AND account_id IS NOT NULL AND lemma IS NOT NULL
    GROUP BY ALL
), scored AS (
    SELECT *, count(*) OVER (PARTITION BY lemma) AS n_accounts,
        n_words * ln((SELECT count(DISTINCT account_id) FROM counts) / n_accounts) AS score
    FROM counts
)
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY round(score, 6) DESC, lemma) AS rank_num,
    lemma, n_words, n_accounts, score
FROM scored QUALIFY rank_num <= 10
