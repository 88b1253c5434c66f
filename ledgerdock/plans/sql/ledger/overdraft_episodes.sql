WITH cures AS (
    SELECT *, min(post_date) FILTER (balance >= 0)
        OVER (PARTITION BY account_guid ORDER BY post_date DESC) AS cured_date
    FROM checking_days
)
SELECT account_guid, min(post_date) AS start_date, cured_date,
    max(cured_date - post_date)::INT AS days_overdrawn, min(balance) AS lowest_balance
FROM cures
WHERE balance < 0
GROUP BY ALL
