SELECT folder_date, file_name, role, table_name,
    coalesce(sum(strlen(line_text) + 1), 0)::BIGINT AS size_bytes
FROM files LEFT JOIN landing_lines USING (file_id)
GROUP BY ALL
