WITH winners AS (
    SELECT member_guid, first_name, last_name, day AS dob, folder_date AS source_folder
    FROM good_records
    WHERE table_name = 'MEMBERS' AND member_guid IS NOT NULL
    QUALIFY 1 = row_number()
        OVER (PARTITION BY member_guid ORDER BY folder_date DESC, file_name DESC, record_no DESC)
)
SELECT w.*,
    CASE WHEN count(m.member_guid) = 0 THEN 'inserted'
        WHEN bool_and(m.first_name IS NOT DISTINCT FROM w.first_name
            AND m.last_name IS NOT DISTINCT FROM w.last_name
            AND m.dob IS NOT DISTINCT FROM w.dob) THEN 'unchanged'
        ELSE 'updated' END AS outcome
FROM winners w LEFT JOIN members m ON m.member_guid = w.member_guid
GROUP BY ALL
UNION ALL
SELECT *, NULL, 'kept' FROM members ANTI JOIN winners USING (member_guid)
