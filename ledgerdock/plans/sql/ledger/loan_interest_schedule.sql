WITH RECURSIVE paid AS (
    SELECT account_guid, date_trunc('month', post_date)::DATE AS paid_month,
        sum(transaction_amount) AS amount
    FROM postings GROUP BY ALL
), schedule (account_guid, schedule_month, opening_debt, interest, payments, closing_debt) AS (
    SELECT account_guid, DATE '2022-12-01',
        starting_debt, 0::DECIMAL(38, 2), 0::DECIMAL(38, 2), starting_debt
    FROM single_loans
    UNION ALL
    SELECT s.account_guid, (schedule_month + INTERVAL 1 MONTH)::DATE, s.closing_debt,
        round(greatest(s.closing_debt, 0) * 0.005, 2) AS charged, coalesce(amount, 0) AS repaid,
        s.closing_debt + charged - repaid
    FROM schedule s
    LEFT JOIN paid p ON p.account_guid = s.account_guid
        AND paid_month = (schedule_month + INTERVAL 1 MONTH)::DATE
    WHERE schedule_month < DATE '2024-12-01'
)
SELECT * FROM schedule WHERE schedule_month >= DATE '2023-01-01'
