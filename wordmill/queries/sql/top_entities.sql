WITH mentions AS (
    SELECT *, count(*) OVER (PARTITION BY type, text) AS n_spelled FROM {{nested_mentions}}
), counts AS (
    SELECT type, entity, first(text ORDER BY n_spelled DESC, text) AS spelling, count(*) AS n_mentions,
        count(DISTINCT doc_id) AS n_documents, count(DISTINCT account_id) AS n_accounts
    FROM mentions GROUP BY type, entity
)
SELECT type, row_number() OVER (PARTITION BY type ORDER BY n_documents DESC, n_mentions DESC, entity) AS rank_num,
    * EXCLUDE type
FROM counts QUALIFY rank_num <= 50
