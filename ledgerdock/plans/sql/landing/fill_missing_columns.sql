SELECT file_id, member_guid, first_name, last_name, day AS dob,
    coalesce(array_to_string(missing, ','), '') AS filled_columns
FROM verdicts JOIN typed_records USING (basis, file_id)
WHERE basis = 'ledger' AND table_name = 'MEMBERS' AND readable AND rows_invalid = 0
