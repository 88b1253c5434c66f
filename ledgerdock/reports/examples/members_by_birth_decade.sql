-- How many members were born in each decade, and how many accounts they own between them.
WITH born AS (
    SELECT member_guid, year(min(dob)) DIV 10 * 10 AS birth_decade
    FROM members
    WHERE member_guid IS NOT NULL
    GROUP BY member_guid
), owned AS (
    SELECT member_guid, count(DISTINCT account_guid) AS account_count
    FROM accounts
    GROUP BY member_guid
)
SELECT birth_decade, count(*) AS member_count, coalesce(sum(account_count), 0) AS ownership_count
FROM born LEFT JOIN owned USING (member_guid)
GROUP BY birth_decade
