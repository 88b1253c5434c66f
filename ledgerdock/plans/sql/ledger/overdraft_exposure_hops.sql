WITH RECURSIVE reached (member_guid, hops, nearest_account) USING KEY (member_guid) AS (
    SELECT member_guid, 0, min(account_guid)
    FROM ownerships JOIN single_checking USING (account_guid) LEFT JOIN nets USING (account_guid)
    WHERE starting_balance + coalesce(net, 0) < 0
    GROUP BY member_guid
    UNION ALL
    SELECT other.member_guid, min(r.hops) + 1, min(r.nearest_account)
    FROM reached r
    JOIN ownerships own ON own.member_guid = r.member_guid
    JOIN ownerships other ON other.account_guid = own.account_guid
    ANTI JOIN recurring.reached known ON known.member_guid = other.member_guid
    GROUP BY other.member_guid
)
SELECT * FROM reached
