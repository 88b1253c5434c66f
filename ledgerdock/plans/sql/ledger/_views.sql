-- The terms that the ledger jobs share.
WITH postings AS (
    SELECT * FROM ledger_transactions
    WHERE account_guid IS NOT NULL AND transaction_amount IS NOT NULL AND post_date IS NOT NULL
), nets AS (
    SELECT account_guid, sum(transaction_amount) AS net FROM ledger_transactions GROUP BY ALL
), single_checking AS (
    SELECT account_guid, max(starting_balance) AS starting_balance FROM checking
    WHERE account_guid IS NOT NULL AND starting_balance IS NOT NULL GROUP BY ALL
), single_loans AS (
    SELECT account_guid, max(starting_debt) AS starting_debt FROM loans
    WHERE account_guid IS NOT NULL AND starting_debt IS NOT NULL GROUP BY ALL
), ownerships AS (
    SELECT DISTINCT account_guid, member_guid FROM accounts
    WHERE account_guid IS NOT NULL AND member_guid IS NOT NULL
), creations AS (
    SELECT account_guid, min(creation_date) AS creation_date FROM accounts
    WHERE account_guid IS NOT NULL AND creation_date IS NOT NULL GROUP BY ALL
), posting_days AS (
    SELECT account_guid, post_date, count(*) AS posting_count,
        sum(transaction_amount) AS net_amount,
        sum(sum(transaction_amount)) OVER (PARTITION BY account_guid ORDER BY post_date) AS so_far
    FROM postings GROUP BY account_guid, post_date
), checking_days AS (
    SELECT *, starting_balance + so_far AS balance
    FROM posting_days JOIN single_checking USING (account_guid)
), checking_rows AS (
    SELECT c.account_guid, starting_balance,
        starting_balance + coalesce(sum(transaction_amount), 0) AS balance
    FROM checking c LEFT JOIN ledger_transactions t ON c.account_guid = t.account_guid
    GROUP BY c.account_guid, starting_balance
), loan_rows AS (
    SELECT l.account_guid, starting_debt,
        starting_debt - coalesce(sum(transaction_amount), 0) AS remaining_debt
    FROM loans l LEFT JOIN ledger_transactions t ON l.account_guid = t.account_guid
    GROUP BY l.account_guid, starting_debt
), assets AS (
    SELECT coalesce(sum(amount), 0) AS total_assets
    FROM (SELECT balance amount FROM checking_rows UNION ALL SELECT -remaining_debt FROM loan_rows)
), products AS (
    SELECT 'checking' AS product, account_guid, starting_balance AS opening FROM checking
    UNION ALL
    SELECT 'loan', account_guid, starting_debt FROM loans
), owned_products AS (
    SELECT product, member_guid, first_name, last_name, account_guid, opening,
        coalesce(sum(transaction_amount), 0) AS moved
    FROM products
    JOIN accounts USING (account_guid)
    JOIN members USING (member_guid)
    LEFT JOIN ledger_transactions USING (account_guid)
    GROUP BY ALL
), overdrawn AS (
    SELECT member_guid, first_name, last_name, account_guid, opening + moved AS balance
    FROM owned_products WHERE product = 'checking' AND balance < 0
), overpaid AS (
    SELECT member_guid, first_name, last_name, account_guid, moved - opening AS overpaid_amount
    FROM owned_products WHERE product = 'loan' AND overpaid_amount > 0
)
