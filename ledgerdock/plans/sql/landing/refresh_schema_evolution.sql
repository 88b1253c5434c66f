WITH loaded AS (
    SELECT folder_date, table_name, sum(record_count) AS row_count
    FROM verdicts WHERE basis = 'manifest' AND fits GROUP BY ALL
)
SELECT refresh.folder_date, table_name, created.folder_date AS declared_on,
    array_to_string(expected, '|') AS column_names, array_to_string(types, '|') AS column_types,
    coalesce(row_count, 0)::BIGINT AS row_count
FROM (FROM declared_tables LEFT JOIN loaded USING (folder_date, table_name)) created
JOIN usable_folders refresh ON created.folder_date <= refresh.folder_date
QUALIFY declared_on = max(declared_on) OVER (PARTITION BY refresh.folder_date, lower(table_name))
