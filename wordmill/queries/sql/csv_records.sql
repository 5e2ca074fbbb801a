-- The records of the enclosing query's table files, as lists of values. Record 1 is the header.
WITH cut AS (
    SELECT file_name, list_filter(
        list_transform(
            regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])*\n?'),
            lambda line: regexp_replace(line, '\r?\n$', '')),
        lambda line: line != '') AS lines
    FROM files
), records AS (
    SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS record_num FROM cut
)
SELECT file_name, record_num, list_transform(
    regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1),
    lambda field: nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')) AS fields
FROM records
