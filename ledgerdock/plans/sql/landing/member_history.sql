WITH snapshots AS (
    SELECT folder_date, row_number() OVER by_date AS snapshot_no,
        lead(folder_date) OVER by_date AS next_folder
    FROM (SELECT DISTINCT folder_date FROM good_files WHERE table_name = 'MEMBERS')
    WINDOW by_date AS (ORDER BY folder_date)
), versions AS (
    SELECT * FROM good_records JOIN snapshots USING (folder_date)
    WHERE table_name = 'MEMBERS' AND member_guid IS NOT NULL
    QUALIFY 1 = row_number()
        OVER (PARTITION BY member_guid, folder_date ORDER BY file_name DESC, record_no DESC)
), runs AS (
    SELECT *, snapshot_no - row_number()
        OVER (PARTITION BY member_guid, first_name, last_name, day ORDER BY snapshot_no) AS run
    FROM versions
)
SELECT member_guid, min(folder_date) AS valid_from,
    last(next_folder ORDER BY folder_date) AS valid_to, first_name, last_name, day AS dob
FROM runs
GROUP BY member_guid, first_name, last_name, day, run
