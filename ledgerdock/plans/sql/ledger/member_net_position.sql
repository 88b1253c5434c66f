SELECT member_guid, count(starting_balance) AS checking_count,
    coalesce(sum(starting_balance + coalesce(net, 0)), 0) AS checking_total,
    count(starting_debt) AS loan_count,
    coalesce(sum(starting_debt - coalesce(net, 0)), 0) AS debt_total,
    checking_total - debt_total AS net_position
FROM (SELECT DISTINCT member_guid FROM members WHERE member_guid IS NOT NULL)
LEFT JOIN ownerships USING (member_guid)
LEFT JOIN single_checking USING (account_guid)
LEFT JOIN single_loans USING (account_guid)
LEFT JOIN nets USING (account_guid)
GROUP BY member_guid
