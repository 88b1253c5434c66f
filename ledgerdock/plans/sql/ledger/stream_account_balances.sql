SELECT 'checking' AS product, account_guid, starting_balance AS opening_amount,
    balance AS current_amount
FROM checking_rows
UNION ALL
SELECT 'loan', account_guid, starting_debt, remaining_debt FROM loan_rows
