SELECT table_name,
    CASE WHEN account_guid NOT IN (FROM missing_tokens) THEN account_guid END AS account_guid,
    coalesce(starting_balance, starting_debt) AS opening_amount,
    CASE WHEN member_guid NOT IN (FROM missing_tokens) THEN member_guid END AS member_guid,
    creation_date
FROM (
    SELECT '_CHECKING' AS table_name, * FROM checking
    UNION ALL BY NAME SELECT '.LOANS' AS table_name, * FROM loans
    UNION ALL BY NAME SELECT '[Q4] 09:30 ACCOUNTS' AS table_name, * FROM accounts
)
