SELECT member_guid, first_name, last_name, account_guid, starting_balance,
    count(*) AS multiplier,
    starting_balance + coalesce(any_value(net), 0) AS plain_balance,
    starting_balance + coalesce(sum(net), 0) AS reported_balance,
    (plain_balance < 0) <> (reported_balance < 0) AS verdict_differs
FROM checking
JOIN accounts USING (account_guid)
JOIN members USING (member_guid)
LEFT JOIN nets USING (account_guid)
WHERE starting_balance IS NOT NULL
GROUP BY member_guid, first_name, last_name, account_guid, starting_balance
HAVING count(*) > 1
