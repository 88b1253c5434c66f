WITH delivered AS (
    SELECT account_guid, amount, day, max(copies) AS delivered_copies
    FROM (
        SELECT folder_date, account_guid, amount, day, count(*) AS copies
        FROM good_records WHERE table_name = 'TRANSACTIONS' GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT d.account_guid, amount AS transaction_amount, day AS post_date,
    coalesce(copies, 0) AS stored_copies, delivered_copies,
    delivered_copies - stored_copies AS added_copies
FROM delivered d
LEFT JOIN (SELECT *, count(*) AS copies FROM ledger_transactions GROUP BY ALL) s
    ON s.account_guid IS NOT DISTINCT FROM d.account_guid
    AND s.transaction_amount IS NOT DISTINCT FROM amount AND s.post_date IS NOT DISTINCT FROM day
WHERE added_copies > 0
