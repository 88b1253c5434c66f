WITH known (table_name, column_name) AS (
    SELECT 'members', unnest(['member_guid', 'first_name', 'last_name', 'dob'])
    UNION ALL SELECT 'accounts', unnest(['account_guid', 'member_guid', 'creation_date'])
    UNION ALL SELECT 'checking', unnest(['account_guid', 'starting_balance'])
    UNION ALL SELECT 'loans', unnest(['account_guid', 'starting_debt'])
    UNION ALL
    SELECT 'ledger_transactions', unnest(['account_guid', 'transaction_amount', 'post_date'])
    UNION ALL
    SELECT 'custom_fields', unnest(['custom_guid', 'custom_date', 'custom_text', 'custom_numeric'])
), all_rows AS (
    SELECT 'members' AS table_name, COLUMNS(*)::VARCHAR FROM members
    UNION ALL BY NAME SELECT 'accounts' AS table_name, COLUMNS(*)::VARCHAR FROM accounts
    UNION ALL BY NAME SELECT 'checking' AS table_name, COLUMNS(*)::VARCHAR FROM checking
    UNION ALL BY NAME SELECT 'loans' AS table_name, COLUMNS(*)::VARCHAR FROM loans
    UNION ALL BY NAME
    SELECT 'ledger_transactions' AS table_name, COLUMNS(*)::VARCHAR FROM ledger_transactions
    UNION ALL BY NAME SELECT 'custom_fields' AS table_name, COLUMNS(*)::VARCHAR FROM custom_fields
), counted AS (
    SELECT table_name, column_name, text, count(*) AS copies,
        CASE WHEN regexp_matches(column_name, 'balance|debt|amount|numeric')
            THEN text::DECIMAL(38, 4) END AS number
    FROM all_rows
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    GROUP BY table_name, column_name, text
)
SELECT table_name, column_name,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (text IS NULL), 0)::BIGINT AS null_count,
    count(text) AS distinct_count,
    coalesce(max(copies) FILTER (text IS NOT NULL), 0) AS top_count,
    coalesce(arg_min(text, number), min(text)) AS min_value,
    coalesce(arg_max(text, number), max(text)) AS max_value
FROM known LEFT JOIN counted USING (table_name, column_name)
GROUP BY ALL
