WITH weeks AS (
    SELECT type, entity, date_trunc('week', posted_day)::DATE AS week_start, count(DISTINCT doc_id) AS n_documents
    FROM {{nested_mentions}} WHERE type IN ('PERSON', 'ORG', 'GPE') AND posted_day IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, coalesce(sum(earlier.n_documents), 0) / 4 AS baseline,
    this.n_documents >= 3 AND this.n_documents >= 3 * baseline AS is_burst
FROM weeks AS this
LEFT JOIN weeks AS earlier
    ON earlier.type = this.type AND earlier.entity = this.entity AND this.week_start - earlier.week_start BETWEEN 7 AND 28
GROUP BY this.type, this.entity, this.week_start, this.n_documents
