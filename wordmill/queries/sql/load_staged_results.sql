WITH files AS (SELECT * FROM staged_files)
SELECT fields[1] AS identifier, fields[2] AS text, fields[3] AS type,
    try_cast(fields[4] AS BIGINT) AS start_char, try_cast(fields[5] AS BIGINT) AS end_char
FROM {{csv_records}}
WHERE record_num > 1
QUALIFY bool_and(len(fields) = 5 AND fields[1] IS NOT NULL AND len(list_filter(fields[4:5], lambda value:
    value IS NOT NULL AND (NOT regexp_full_match(value, '[+-]?[0-9]+') OR try_cast(value AS BIGINT) IS NULL))) = 0
) OVER (PARTITION BY file_name)
