SELECT file_id, column_name, field_text AS token, count(*) AS occurrences, record_count
FROM data_files JOIN cells USING (file_id, readable)
WHERE readable AND present IS NULL
GROUP BY ALL
