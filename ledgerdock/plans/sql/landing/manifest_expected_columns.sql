SELECT folder_date, table_name, array_to_string(expected, ',') AS column_names,
    len(expected)::INT AS column_count, count(file_id) AS file_count
FROM declared_tables LEFT JOIN files USING (folder_date, table_name)
GROUP BY folder_date, table_name, expected
