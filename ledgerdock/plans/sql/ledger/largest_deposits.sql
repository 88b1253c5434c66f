WITH deposits AS (
    SELECT account_guid, starting_balance + coalesce(net, 0) AS balance
    FROM single_checking LEFT JOIN nets USING (account_guid)
    WHERE balance > 0
)
SELECT account_guid, (row_number() OVER ranking)::INT AS rank_no, balance,
    balance::DOUBLE / (sum(balance) OVER ())::DOUBLE AS deposit_share,
    (sum(balance) OVER ranking)::DOUBLE / (sum(balance) OVER ())::DOUBLE AS cumulative_share
FROM deposits
WINDOW ranking AS (ORDER BY balance DESC, account_guid)
QUALIFY rank_no <= 100
