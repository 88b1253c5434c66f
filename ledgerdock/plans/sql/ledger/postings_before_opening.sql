SELECT account_guid, creation_date, count(*) AS early_count,
    sum(transaction_amount) AS early_amount, min(post_date) AS first_post_date,
    max(creation_date - post_date)::INT AS days_early
FROM postings JOIN creations USING (account_guid)
WHERE post_date < creation_date
GROUP BY ALL
