WITH cutoffs AS (
    SELECT folder_date, lag(folder_date) OVER (ORDER BY folder_date) AS cutoff
    FROM (SELECT DISTINCT folder_date FROM files WHERE table_name = 'TRANSACTIONS')
), sent AS (
    SELECT * FROM good_records JOIN cutoffs USING (folder_date) WHERE table_name = 'TRANSACTIONS'
), timed AS (
    SELECT *, CASE WHEN day IS NULL THEN 'undated'
        WHEN EXISTS (
            FROM sent e WHERE e.folder_date < s.folder_date AND e.day = s.day
            AND e.account_guid IS NOT DISTINCT FROM s.account_guid
            AND e.amount IS NOT DISTINCT FROM s.amount
        ) THEN 'resent'
        WHEN day <= cutoff THEN 'late' ELSE 'current' END AS timing
    FROM sent s
)
SELECT folder_date, timing, count(*) AS row_count, coalesce(sum(amount), 0) AS amount_sum,
    min(day) AS oldest_date
FROM timed
GROUP BY ALL
