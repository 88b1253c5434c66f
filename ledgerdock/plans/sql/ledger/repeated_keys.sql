SELECT * FROM (
    SELECT 'accounts' AS table_name, account_guid, member_guid,
        count(*) AS row_count, count(DISTINCT [creation_date]) AS version_count
    FROM accounts WHERE account_guid IS NOT NULL AND member_guid IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'members', NULL, member_guid, count(*), count(DISTINCT (first_name, last_name, dob))
    FROM members WHERE member_guid IS NOT NULL GROUP BY member_guid
    UNION ALL
    SELECT if(product = 'loan', 'loans', product), account_guid, NULL,
        count(*), count(DISTINCT [opening])
    FROM products WHERE account_guid IS NOT NULL GROUP BY product, account_guid
)
WHERE row_count > 1
