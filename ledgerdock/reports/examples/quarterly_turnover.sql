-- Money in and out in each calendar quarter.
SELECT
    trunc(post_date, 'quarter') AS quarter_start,
    count(*) AS transaction_count,
    sum(transaction_amount) FILTER (WHERE transaction_amount > 0) AS money_in,
    sum(transaction_amount) FILTER (WHERE transaction_amount < 0) AS money_out
FROM transactions
WHERE post_date IS NOT NULL
GROUP BY quarter_start
