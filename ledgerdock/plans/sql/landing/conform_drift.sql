SELECT file_id,
    max(present) FILTER (column_name = 'CUSTOM_GUID') AS custom_guid,
    max(present) FILTER (column_name = 'CUSTOM_DATE') AS custom_date,
    max(present) FILTER (column_name = 'CUSTOM_TEXT') AS custom_text,
    max(present) FILTER (column_name = 'CUSTOM_NUMERIC') AS custom_numeric
FROM expectations JOIN cells USING (file_id, readable)
WHERE basis = 'ledger' AND table_name = 'CUSTOM_FIELDS' AND readable AND missing = []
GROUP BY file_id, record_no
