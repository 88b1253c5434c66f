WITH labelled AS (
    SELECT p.*, year(post_date)::INT AS post_year, month(post_date)::INT AS post_month,
        EXISTS (FROM checking c WHERE c.account_guid = p.account_guid) AS is_checking,
        EXISTS (FROM loans l WHERE l.account_guid = p.account_guid) AS is_loan
    FROM postings p
), named AS (
    SELECT *, CASE WHEN is_checking AND is_loan THEN 'both' WHEN is_checking THEN 'checking'
        WHEN is_loan THEN 'loan' ELSE 'none' END AS product
    FROM labelled
)
SELECT CASE grouping(product, post_year, post_month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'product' ELSE 'all' END AS grain,
    product, post_year, post_month, count(*) AS posting_count,
    count(DISTINCT account_guid) AS account_count,
    coalesce(sum(greatest(transaction_amount, 0)), 0) AS credits,
    coalesce(-sum(least(transaction_amount, 0)), 0) AS debits,
    coalesce(sum(transaction_amount), 0) AS net_amount
FROM named
GROUP BY ROLLUP (product, post_year, post_month)
