SELECT account_guid, post_date, balance - net_amount AS balance_before, balance AS balance_after
FROM checking_days
WHERE balance_before >= 0 AND balance_after < 0
