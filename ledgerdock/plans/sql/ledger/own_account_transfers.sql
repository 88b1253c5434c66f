WITH owned AS (SELECT * FROM postings JOIN ownerships USING (account_guid))
SELECT d.account_guid AS from_account, c.account_guid AS to_account, d.post_date,
    c.transaction_amount AS amount, min(d.member_guid) AS member_guid,
    count(l.account_guid) > 0 AS to_loan
FROM owned d
JOIN owned c ON c.member_guid = d.member_guid AND c.post_date = d.post_date
    AND c.transaction_amount = -d.transaction_amount AND c.account_guid <> d.account_guid
LEFT JOIN loans l ON l.account_guid = c.account_guid
WHERE d.transaction_amount < 0
GROUP BY ALL
