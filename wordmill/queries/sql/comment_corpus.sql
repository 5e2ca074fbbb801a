-- The comments in the CSV files as a corpus.
SELECT DISTINCT md5_number(length(identifier) || ':' || identifier || text) AS doc, identifier, 'en' AS lang, text
FROM {{scan_csv_folder}}
WHERE identifier IS NOT NULL AND length(text) <= 1000000
