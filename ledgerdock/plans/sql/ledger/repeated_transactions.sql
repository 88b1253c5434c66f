SELECT account_guid, transaction_amount, post_date, count(*) AS copies,
    sum(transaction_amount) - transaction_amount AS excess_amount
FROM postings
GROUP BY account_guid, transaction_amount, post_date
HAVING count(*) > 1
