WITH paid AS (
    SELECT account_guid, starting_debt, min(post_date) AS payoff_date
    FROM posting_days JOIN single_loans USING (account_guid)
    WHERE starting_debt > 0 AND so_far >= starting_debt
    GROUP BY ALL
)
SELECT account_guid, payoff_date,
    count(*) FILTER (post_date > payoff_date AND transaction_amount > 0) AS later_payments,
    coalesce(sum(transaction_amount) FILTER (post_date > payoff_date AND transaction_amount > 0), 0)
        AS later_amount,
    starting_debt - sum(transaction_amount) AS remaining_debt
FROM paid JOIN postings USING (account_guid)
GROUP BY account_guid, payoff_date, starting_debt
