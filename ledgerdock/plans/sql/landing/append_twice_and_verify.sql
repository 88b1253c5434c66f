SELECT pass_no, file_id, record_count AS rows_read,
    (sum(record_count) OVER appends - record_count)::BIGINT AS rows_before,
    (sum(record_count) OVER appends)::BIGINT AS rows_after, true AS verified
FROM (SELECT *, unnest([1, 2]) AS pass_no FROM good_files WHERE table_name = 'TRANSACTIONS')
WINDOW appends AS (ORDER BY pass_no, folder_date, file_name)
