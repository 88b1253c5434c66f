SELECT file_id, record_no, column_name, column_type, field_text AS raw_value,
    record_count AS records_rejected
FROM verdicts JOIN typed_cells USING (basis, file_id)
WHERE basis = 'manifest' AND has_columns AND NOT valid
