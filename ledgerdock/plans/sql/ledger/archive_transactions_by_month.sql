SELECT date_trunc('month', post_date)::DATE AS post_month, count(*) AS row_count,
    count(DISTINCT account_guid) AS account_count,
    coalesce(sum(transaction_amount), 0) AS amount_sum
FROM ledger_transactions
GROUP BY ALL
