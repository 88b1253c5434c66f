WITH stored AS (
    SELECT table_name, typed_cells.* FROM newest_files JOIN typed_cells USING (basis, file_id)
)
SELECT table_name, column_name, column_no, column_type, count(record_no) AS row_count,
    count(record_no) - count(typed_value) AS null_count,
    count(DISTINCT typed_value) AS distinct_count,
    (sum(length(typed_value)) FILTER (column_type = 'string'))::BIGINT AS total_length,
    round(sum(if(column_type LIKE 'decimal%', typed_value, NULL)::DECIMAL(38, 12)), 4) AS value_sum,
    min(if(column_type IN ('date', 'timestamp_ntz'), typed_value[:10], NULL))::DATE AS first_day,
    max(if(column_type IN ('date', 'timestamp_ntz'), typed_value[:10], NULL))::DATE AS last_day
FROM declared LEFT JOIN stored USING (table_name, column_name, column_type)
WHERE folder_date = (SELECT max(folder_date) FROM files)
GROUP BY ALL
