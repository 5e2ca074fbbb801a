WITH files AS (SELECT * FROM comment_files), records AS {{csv_records}}
SELECT file_name,
    body.fields[list_position(header.fields, 'comment_id')] AS identifier,
    body.fields[list_position(header.fields, 'comment_text')] AS text
FROM records AS body JOIN records AS header USING (file_name)
WHERE header.record_num = 1 AND body.record_num > 1 AND len(body.fields) = len(header.fields)
    AND list_has_all(header.fields, ['comment_id', 'comment_text'])
