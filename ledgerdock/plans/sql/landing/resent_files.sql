WITH contents AS (
    SELECT file_id, list(line_text ORDER BY line_pos) AS content FROM landing_lines GROUP BY ALL
)
SELECT file_id, folder_date, file_name,
    first(file_id) OVER (PARTITION BY content ORDER BY arrived_at, file_id) AS original_file_id,
    len(content) AS line_count
FROM files JOIN contents USING (file_id)
QUALIFY file_id <> original_file_id
