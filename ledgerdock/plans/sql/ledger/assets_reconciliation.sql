WITH weighted AS (
    SELECT transaction_amount AS amount, weight
    FROM ledger_transactions
    LEFT JOIN (SELECT account_guid, count(opening) AS weight FROM products GROUP BY ALL)
        USING (account_guid)
), items (item, amount) AS (
    SELECT 'checking_openings', sum(starting_balance) FROM (SELECT DISTINCT * FROM checking)
    UNION ALL SELECT 'loan_openings', -sum(starting_debt) FROM (SELECT DISTINCT * FROM loans)
    UNION ALL SELECT 'all_transactions', sum(amount) FROM weighted
    UNION ALL SELECT 'no_product', -sum(amount) FROM weighted WHERE weight IS NULL
    UNION ALL SELECT 'null_opening', -sum(amount) FROM weighted WHERE weight = 0
    UNION ALL SELECT 'counted_again', sum(amount * (weight - 1)) FROM weighted WHERE weight > 1
    UNION ALL SELECT 'total_assets', total_assets FROM assets
)
SELECT item, coalesce(amount, 0) AS amount FROM items
