WITH changes AS (
    SELECT post_date,
        coalesce(sum(transaction_amount) FILTER (opening IS NOT NULL), 0) AS day_change
    FROM ledger_transactions LEFT JOIN products USING (account_guid)
    WHERE post_date IS NOT NULL
    GROUP BY ALL
)
SELECT post_date, day_change,
    (SELECT total_assets FROM assets) + day_change - sum(day_change) OVER (ORDER BY post_date DESC)
        AS total_assets
FROM changes
