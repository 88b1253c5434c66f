SELECT account_guid, starting_debt - coalesce(sum(transaction_amount), 0) AS remaining_debt,
    max(post_date) FILTER (transaction_amount > 0) AS last_payment,
    (DATE '2024-12-31' - last_payment)::INT AS days_since,
    CASE WHEN days_since > 90 THEN 'over 90' WHEN days_since > 60 THEN '61-90'
        WHEN days_since > 30 THEN '31-60' WHEN days_since >= 0 THEN '0-30'
        ELSE 'never paid' END AS age_band
FROM single_loans
LEFT JOIN (SELECT * FROM postings WHERE post_date <= DATE '2024-12-31') USING (account_guid)
GROUP BY account_guid, starting_debt
HAVING remaining_debt > 0
