SELECT file_id, record_no, column_name, column_type, typed_value, valid
FROM verdicts JOIN typed_cells USING (basis, file_id)
WHERE basis = 'manifest' AND has_columns AND column_type <> 'string'
