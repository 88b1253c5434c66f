WITH steps AS (
    SELECT lag(folder_date) OVER (ORDER BY folder_date) AS earlier, folder_date AS later
    FROM (SELECT DISTINCT folder_date FROM good_files WHERE table_name = 'ACCOUNTS')
    QUALIFY earlier IS NOT NULL
), owned AS (
    SELECT folder_date AS snapshot, account_guid, member_guid, min(day) AS created
    FROM good_records
    WHERE table_name = 'ACCOUNTS' AND account_guid IS NOT NULL AND member_guid IS NOT NULL
    GROUP BY ALL
)
SELECT later AS folder_date, account_guid, member_guid,
    CASE WHEN o.snapshot IS NULL THEN 'added' WHEN n.snapshot IS NULL THEN 'removed'
        WHEN o.created IS DISTINCT FROM n.created THEN 'changed' END AS change_kind,
    o.created AS old_date, n.created AS new_date
FROM (FROM steps JOIN owned ON snapshot = earlier) o
FULL JOIN (FROM steps JOIN owned ON snapshot = later) n USING (later, account_guid, member_guid)
WHERE change_kind IS NOT NULL
