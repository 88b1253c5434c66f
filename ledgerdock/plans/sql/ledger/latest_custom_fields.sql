SELECT custom_guid,
    CASE WHEN custom_guid IN (SELECT member_guid FROM members) THEN 'member'
        WHEN custom_guid IN (SELECT account_guid FROM accounts) THEN 'account'
        ELSE 'unknown' END AS owner_kind,
    custom_date, custom_text, custom_numeric,
    count(*) OVER (PARTITION BY custom_guid) AS entry_count
FROM custom_fields
WHERE custom_guid IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY custom_guid
    ORDER BY custom_date DESC NULLS LAST, custom_numeric DESC NULLS LAST,
        custom_text DESC NULLS LAST
)
