SELECT account_guid, amount AS transaction_amount, day AS post_date
FROM good_records WHERE table_name = 'TRANSACTIONS'
