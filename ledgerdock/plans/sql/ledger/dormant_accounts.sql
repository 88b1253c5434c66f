SELECT account_guid, starting_balance + coalesce(sum(transaction_amount), 0) AS balance,
    max(post_date) AS last_activity, (DATE '2024-12-31' - last_activity)::INT AS idle_days
FROM single_checking
LEFT JOIN (SELECT * FROM postings WHERE post_date <= DATE '2024-12-31') USING (account_guid)
GROUP BY account_guid, starting_balance
HAVING balance <> 0 AND coalesce(idle_days, 180) >= 180
