WITH faults AS (
    SELECT basis, file_id, record_no,
        min(if(column_type = 'date', 'invalid_date', 'invalid_amount')) AS fault
    FROM typed_cells WHERE NOT valid GROUP BY ALL
), judged AS (
    SELECT file_id, record_no, amount,
        CASE WHEN NOT complete THEN 'cut_off' WHEN len(fields) > len(header) THEN 'too_many_fields'
            ELSE coalesce(fault, 'stored') END AS outcome
    FROM expectations
    JOIN typed_records USING (basis, file_id)
    JOIN csv_rows USING (file_id, record_no)
    LEFT JOIN faults USING (basis, file_id, record_no)
    WHERE basis = 'ledger' AND table_name = 'TRANSACTIONS' AND missing = []
)
SELECT file_id, outcome, count(*) AS record_count, min(record_no) AS first_record_no,
    CASE WHEN outcome = 'stored' THEN coalesce(sum(amount), 0) END AS amount_sum
FROM judged
GROUP BY file_id, outcome
