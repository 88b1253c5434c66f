WITH pairs AS (
    SELECT file_id, table_name, names, lag(file_id) OVER deliveries AS previous_file_id,
        lag(names) OVER deliveries AS previous
    FROM data_files
    WHERE header IS NOT NULL
    WINDOW deliveries AS (PARTITION BY table_name ORDER BY folder_date, file_name)
)
SELECT file_id, table_name, previous_file_id,
    coalesce(array_to_string([n FOR n IN names IF NOT list_contains(previous, n)], ','), '')
        AS added,
    coalesce(array_to_string([n FOR n IN previous IF NOT list_contains(names, n)], ','), '')
        AS removed,
    [n FOR n IN names IF list_contains(previous, n)]
        <> [n FOR n IN previous IF list_contains(names, n)] AS reordered
FROM pairs
WHERE previous_file_id IS NOT NULL
