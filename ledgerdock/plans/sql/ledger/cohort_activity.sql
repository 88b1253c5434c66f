WITH cohorts AS (
    SELECT account_guid, date_trunc('month', creation_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM creations
)
SELECT cohort_month, date_diff('month', cohort_month, post_date)::INT AS age_months, cohort_size,
    count(DISTINCT account_guid) AS active_accounts,
    active_accounts / cohort_size AS active_share, sum(transaction_amount) AS net_amount
FROM cohorts JOIN postings USING (account_guid)
WHERE post_date >= cohort_month
GROUP BY cohort_month, age_months, cohort_size
