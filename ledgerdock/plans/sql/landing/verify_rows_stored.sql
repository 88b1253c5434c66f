WITH stored AS (
    SELECT 'MEMBERS' AS table_name, * RENAME (dob AS day) FROM members
    UNION ALL BY NAME
    SELECT 'ACCOUNTS' AS table_name, * RENAME (creation_date AS day) FROM accounts
    UNION ALL BY NAME
    SELECT 'TRANSACTIONS' AS table_name, * RENAME (transaction_amount AS amount, post_date AS day)
    FROM ledger_transactions
), in_table AS (
    SELECT (table_name, account_guid, member_guid, first_name, last_name, day, amount) AS content,
        count(*) AS copies
    FROM stored GROUP BY ALL
), in_files AS (
    SELECT (table_name, account_guid, member_guid, first_name, last_name, day, amount) AS content,
        file_id, count(*) AS copies
    FROM good_records GROUP BY ALL
), found AS (
    SELECT file_id, sum(least(f.copies, t.copies)) AS matched
    FROM in_files f JOIN in_table t ON f.content IS NOT DISTINCT FROM t.content
    GROUP BY ALL
)
SELECT file_id, table_name, record_count AS rows_read, coalesce(matched, 0)::BIGINT AS rows_found,
    rows_read - rows_found AS rows_absent, rows_absent = 0 AS complete
FROM good_files LEFT JOIN found USING (file_id)
WHERE table_name IN ('MEMBERS', 'ACCOUNTS', 'TRANSACTIONS')
