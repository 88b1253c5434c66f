WITH sizes AS (
    SELECT folder_date, table_name, coalesce(sum(record_count), 0)::BIGINT AS row_count
    FROM declared_tables
    LEFT JOIN (FROM verdicts WHERE basis = 'manifest' AND fits) USING (folder_date, table_name)
    GROUP BY ALL
)
SELECT *, lag(row_count) OVER (PARTITION BY table_name ORDER BY folder_date) AS previous_row_count,
    CASE WHEN previous_row_count IS NULL THEN 'new'
        WHEN row_count = previous_row_count THEN 'steady'
        WHEN row_count = 0 THEN 'emptied'
        WHEN previous_row_count = 0 THEN 'refilled'
        WHEN 3 * row_count < 2 * previous_row_count THEN 'shrinks'
        WHEN 2 * row_count > 3 * previous_row_count THEN 'swells'
        ELSE 'steady' END AS effect
FROM sizes
