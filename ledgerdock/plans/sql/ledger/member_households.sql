WITH RECURSIVE links AS (
    SELECT DISTINCT a.member_guid, b.member_guid AS other_guid
    FROM ownerships a JOIN ownerships b USING (account_guid)
), reached (member_guid, start) AS (
    SELECT member_guid, member_guid FROM ownerships
    UNION
    SELECT other_guid, start FROM reached JOIN links USING (member_guid) WHERE start < other_guid
), households AS (
    SELECT member_guid, min(start) AS household_id FROM reached GROUP BY ALL
), sizes AS (
    SELECT household_id, count(DISTINCT member_guid) AS member_count,
        count(DISTINCT account_guid) AS account_count
    FROM households JOIN ownerships USING (member_guid)
    GROUP BY ALL
)
SELECT member_guid, household_id, member_count, account_count
FROM households JOIN sizes USING (household_id)
