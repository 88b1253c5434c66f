WITH stored AS (
    SELECT table_name, typed_records.* FROM newest_files JOIN typed_records USING (basis, file_id)
), products AS (
    SELECT table_name, account_guid, if(table_name = 'LOANS', -amount, amount) AS opening
    FROM stored WHERE table_name IN ('CHECKING', 'LOANS')
), moves AS (
    SELECT account_guid, amount AS moved FROM stored WHERE table_name = 'TRANSACTIONS'
)
SELECT if(table_name = 'LOANS', 'overpaid', 'overdrawn') AS report,
    member_guid, first_name, last_name, account_guid, opening + coalesce(sum(moved), 0) AS amount
FROM products
JOIN (SELECT account_guid, member_guid FROM stored WHERE table_name = 'ACCOUNTS')
    USING (account_guid)
JOIN (SELECT member_guid, first_name, last_name FROM stored WHERE table_name = 'MEMBERS')
    USING (member_guid)
LEFT JOIN moves USING (account_guid)
GROUP BY table_name, member_guid, first_name, last_name, account_guid, opening
HAVING if(table_name = 'LOANS', amount > 0, amount < 0)
UNION ALL
SELECT 'total_assets', NULL, NULL, NULL, NULL, coalesce(sum(amount), 0)
FROM (
    SELECT opening + coalesce(sum(moved), 0) AS amount
    FROM products LEFT JOIN moves USING (account_guid)
    GROUP BY table_name, account_guid, opening
)
