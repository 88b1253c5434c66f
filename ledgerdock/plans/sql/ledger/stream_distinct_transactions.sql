SELECT DISTINCT account_guid, transaction_amount, post_date FROM ledger_transactions
