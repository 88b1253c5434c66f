WITH judged AS (
    SELECT *, CASE WHEN NOT readable THEN 'unreadable'
        WHEN extra <> [] OR names <> header THEN 'extra_columns'
        WHEN rows_invalid > 0 THEN 'invalid_values' ELSE 'loaded' END AS status,
        if(status = 'loaded', record_count, 0) AS rows_inserted
    FROM verdicts
    LEFT JOIN (SELECT basis, file_id, count(typed_value) AS filled FROM typed_cells GROUP BY ALL)
        USING (basis, file_id)
    WHERE basis = 'ledger'
)
SELECT file_id, table_name, status,
    CASE WHEN status = 'loaded' THEN coalesce(array_to_string(missing, ','), '') END AS omitted,
    rows_inserted,
    if(status = 'loaded', rows_inserted * len(expected) - coalesce(filled, 0), 0) AS nulls_inserted,
    (sum(rows_inserted) OVER (PARTITION BY table_name))::BIGINT AS table_rows
FROM judged
