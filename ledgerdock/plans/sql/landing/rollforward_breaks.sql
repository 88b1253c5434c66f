WITH steps AS (
    SELECT lag(folder_date) OVER (ORDER BY folder_date) AS earlier, folder_date AS later
    FROM (SELECT DISTINCT folder_date FROM files WHERE table_name = 'TRANSACTIONS')
), figures AS (
    SELECT folder_date, account_guid, max(amount) FILTER (table_name = 'CHECKING') AS opening,
        coalesce(sum(amount) FILTER (table_name = 'TRANSACTIONS'), 0) AS moved
    FROM good_records GROUP BY ALL
)
SELECT later AS folder_date, o.account_guid, earlier AS previous_folder,
    o.opening + o.moved AS expected_balance, n.opening AS stated_balance,
    stated_balance - expected_balance AS difference
FROM steps
JOIN figures o ON o.folder_date = earlier
JOIN figures n ON n.folder_date = later AND n.account_guid = o.account_guid
WHERE difference <> 0
