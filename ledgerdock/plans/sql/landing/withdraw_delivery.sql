SELECT account_guid, count(*) FILTER (gone) AS rows_removed,
    coalesce(sum(amount) FILTER (gone), 0) AS amount_removed,
    count(*) FILTER (NOT gone) AS rows_left,
    coalesce(sum(amount) FILTER (NOT gone), 0) AS amount_left
FROM (SELECT *, folder_date = DATE '2024-03-31' AS gone FROM good_records)
WHERE table_name = 'TRANSACTIONS'
GROUP BY ALL
