WITH steps AS (
    SELECT lag(folder_date) OVER (ORDER BY folder_date) AS earlier, folder_date AS later
    FROM usable_folders
    QUALIFY earlier IS NOT NULL
)
SELECT later AS folder_date, table_name, column_name,
    CASE WHEN o.column_no IS NULL THEN 'added' WHEN n.column_no IS NULL THEN 'removed'
        WHEN o.column_type <> n.column_type THEN 'retyped'
        WHEN o.column_no <> n.column_no THEN 'moved' END AS change_kind,
    o.column_type AS old_type, n.column_type AS new_type,
    o.column_no AS old_column_no, n.column_no AS new_column_no
FROM (FROM steps JOIN declared ON folder_date = earlier) o
FULL JOIN (FROM steps JOIN declared ON folder_date = later) n USING (later, table_name, column_name)
WHERE change_kind IS NOT NULL
