WITH calendar AS (
    SELECT *, DATE '2024-01-01' + unnest(range(366))::INT AS post_date FROM single_checking
), balances AS (
    SELECT account_guid, starting_balance + coalesce(so_far, 0) AS balance
    FROM calendar ASOF LEFT JOIN posting_days USING (account_guid, post_date)
)
SELECT account_guid, avg(balance)::DOUBLE AS average_balance, min(balance) AS lowest_balance,
    (count(*) FILTER (balance < 0))::INT AS overdrawn_days
FROM balances
GROUP BY ALL
