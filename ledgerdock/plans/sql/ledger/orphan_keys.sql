SELECT check_name, guid, count(*) AS row_count
FROM (
    SELECT 'checking_without_account' AS check_name, account_guid AS guid
    FROM checking ANTI JOIN accounts USING (account_guid)
    UNION ALL
    SELECT 'loan_without_account', account_guid FROM loans ANTI JOIN accounts USING (account_guid)
    UNION ALL
    SELECT 'account_without_member', member_guid FROM accounts ANTI JOIN members USING (member_guid)
    UNION ALL
    SELECT 'transaction_without_product', account_guid
    FROM ledger_transactions ANTI JOIN products USING (account_guid)
)
GROUP BY ALL
