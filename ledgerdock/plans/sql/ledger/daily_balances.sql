SELECT account_guid, post_date, posting_count, net_amount, balance FROM checking_days
