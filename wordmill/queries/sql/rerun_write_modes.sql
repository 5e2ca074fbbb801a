WITH copies AS (SELECT *, count(*) AS n FROM {{named_entities_job}} GROUP BY ALL)
SELECT unnest([1, 2, 3])::BIGINT AS run_num, unnest(['append', 'append', 'overwrite']) AS write_mode,
    unnest([1, 2, 1]) * n_rows AS n_rows, n_distinct_rows
FROM (SELECT coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) AS n_distinct_rows FROM copies)
