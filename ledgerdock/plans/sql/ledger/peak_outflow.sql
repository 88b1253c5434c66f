WITH runs AS (
    SELECT DISTINCT account_guid, post_date AS end_date,
        -sum(transaction_amount) OVER run AS peak_amount, count(*) OVER run AS debit_count
    FROM postings
    WHERE transaction_amount < 0
    WINDOW run AS (PARTITION BY account_guid ORDER BY post_date RANGE INTERVAL 29 DAYS PRECEDING)
)
SELECT * FROM runs
QUALIFY row_number() OVER (PARTITION BY account_guid ORDER BY peak_amount DESC, end_date) = 1
