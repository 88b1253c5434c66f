WITH judged AS (
    SELECT file_id, missing, extra,
        [name FOR name IN names IF list_contains(expected, name)]
            <> [name FOR name IN expected IF list_contains(names, name)] AS reordered
    FROM expectations WHERE basis = 'manifest' AND header IS NOT NULL
)
SELECT file_id, table_name,
    CASE WHEN header IS NULL THEN 'no_header' WHEN j.missing IS NULL THEN 'unknown_table'
        WHEN j.missing <> [] THEN 'missing_columns' WHEN j.extra <> [] THEN 'extra_columns'
        ELSE 'match' END AS verdict,
    verdict IN ('extra_columns', 'match') AS accepted,
    if(j.missing = [], '', array_to_string(j.missing, ',')) AS missing,
    if(j.extra = [], '', array_to_string(j.extra, ',')) AS extra,
    reordered
FROM data_files LEFT JOIN judged j USING (file_id)
