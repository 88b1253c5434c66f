SELECT file_id, record_no, column_no, column_name, nullif(fields[column_no], '') AS field_text
FROM csv_rows JOIN places USING (file_id)
WHERE role = 'data' AND readable AND record_no > 0
