WITH counted AS (SELECT *, count(*) AS copies FROM postings GROUP BY ALL)
SELECT d.account_guid, d.post_date AS debit_date, c.transaction_amount AS amount,
    min(c.post_date) AS credit_date, min(c.post_date - d.post_date)::INT AS gap_days,
    d.copies AS debit_count, arg_min(c.copies, c.post_date) AS credit_count
FROM counted d
JOIN counted c ON c.account_guid = d.account_guid AND c.transaction_amount = -d.transaction_amount
WHERE d.transaction_amount < 0 AND c.post_date - d.post_date BETWEEN 0 AND 7
GROUP BY ALL
