SELECT file_id, table_name, count(record_no) AS rows_stored, coalesce(sum(amount), 0) AS amount_sum
FROM good_files LEFT JOIN typed_records USING (basis, file_id)
WHERE table_name IN ('CHECKING', 'LOANS', 'TRANSACTIONS')
GROUP BY ALL
