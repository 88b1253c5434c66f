WITH debits AS (
    SELECT * FROM postings WHERE transaction_amount < 0
), medians AS (
    SELECT account_guid, list_sort(list(-transaction_amount))[(count(*) + 1) // 2] AS median_size
    FROM debits GROUP BY account_guid HAVING count(*) >= 20
)
SELECT account_guid, post_date, transaction_amount, median_size,
    -transaction_amount::DOUBLE / median_size::DOUBLE AS size_ratio
FROM debits JOIN medians USING (account_guid)
WHERE -transaction_amount > 20 * median_size
