WITH months AS (
    SELECT account_guid, starting_balance,
        unnest(generate_series(
            date_trunc('month', min(post_date)), max(post_date), INTERVAL 1 MONTH
        ))::DATE AS statement_month
    FROM postings JOIN single_checking USING (account_guid)
    GROUP BY account_guid, starting_balance
), placed AS (
    SELECT *, date_trunc('month', post_date) = statement_month AS in_month
    FROM months JOIN postings USING (account_guid)
)
SELECT account_guid, statement_month,
    starting_balance + coalesce(sum(transaction_amount) FILTER (post_date < statement_month), 0)
        AS opening_balance,
    coalesce(sum(transaction_amount) FILTER (in_month AND transaction_amount > 0), 0) AS credits,
    coalesce(-sum(transaction_amount) FILTER (in_month AND transaction_amount < 0), 0) AS debits,
    count(*) FILTER (in_month) AS posting_count,
    opening_balance + credits - debits AS closing_balance
FROM placed
GROUP BY account_guid, statement_month, starting_balance
