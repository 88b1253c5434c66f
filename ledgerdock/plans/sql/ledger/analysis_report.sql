WITH sections (section_no, section) AS (
    VALUES (1, 'Overdrawn Checking Accounts:'), (2, 'Overpaid Loans:'), (3, 'Total Assets:')
), listed AS (
    SELECT 1 AS section_no, first_name, last_name, account_guid, 'Balance: ' || balance AS figure
    FROM overdrawn
    UNION ALL
    SELECT 2, first_name, last_name, account_guid, 'Overpaid Amount: ' || overpaid_amount
    FROM overpaid
), lines AS (
    SELECT section_no,
        'Member: ' || coalesce(first_name, 'None') || ' ' || coalesce(last_name, 'None')
            || ' | Account: ' || account_guid || ' | ' || figure AS line
    FROM listed
    UNION ALL
    SELECT 3, if(total_assets < 0, '-', '') || format('{:,}', trunc(abs(total_assets))::HUGEINT)
        || right(total_assets::VARCHAR, 3)
    FROM assets
)
SELECT section_no, section, coalesce(line, 'None found.') AS line
FROM sections LEFT JOIN lines USING (section_no)
