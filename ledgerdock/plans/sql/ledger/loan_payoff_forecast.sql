SELECT account_guid, count(*) AS point_count, max(post_date) AS last_date,
    starting_debt - sum(net_amount) AS remaining_debt,
    regr_slope(starting_debt - so_far, post_date - DATE '1970-01-01') AS daily_change,
    CASE WHEN daily_change < -0.001 THEN remaining_debt / -daily_change END AS days_to_payoff
FROM posting_days JOIN single_loans USING (account_guid)
GROUP BY account_guid, starting_debt
HAVING point_count >= 3 AND remaining_debt > 0
