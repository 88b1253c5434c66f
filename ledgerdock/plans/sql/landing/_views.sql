-- The deliveries, step by step from lines to checked files. Quotes are taken to come in pairs.
WITH missing_tokens AS (
    SELECT unnest([
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ])
), files AS (
    SELECT *,
        CASE WHEN file_name = 'INFORMATION_SCHEMA.csv' THEN 'manifest'
            WHEN file_name ILIKE '%.csv' AND file_name NOT LIKE '%/%' THEN 'data'
            ELSE 'ignored' END AS role,
        CASE WHEN role = 'data' THEN left(file_name, -4) END AS table_name
    FROM landing_files
), lines AS (
    SELECT file_id, line_pos,
        if(row_number() OVER file = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text)
            AS text,
        sum(length(line_text) - length(replace(line_text, '"', ''))) OVER file % 2 = 0 AS closes
    FROM landing_lines
    WINDOW file AS (PARTITION BY file_id ORDER BY line_pos)
), row_texts AS (
    SELECT file_id, min(line_pos) AS line_pos, bool_or(closes) AS complete,
        regexp_replace(string_agg(text, chr(10) ORDER BY line_pos), '\r$', '') AS row_text
    FROM (
        SELECT *,
            sum(closes::INT) OVER (PARTITION BY file_id ORDER BY line_pos) - closes::INT AS row_no
        FROM lines
    )
    GROUP BY file_id, row_no
), csv_rows AS (
    SELECT file_id, complete,
        row_number() OVER (PARTITION BY file_id ORDER BY line_pos) - 1 AS record_no,
        [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN regexp_extract_all(
            row_text || ',', if(role = 'manifest', ' *', '') || '("(?:[^"]|"")*"|[^,]*),', 1
        )] AS fields
    FROM row_texts JOIN files USING (file_id)
    WHERE role <> 'ignored' AND NOT regexp_full_match(row_text, '[ \t]*')
), csv_files AS (
    SELECT file_id, folder_date, file_name, role, table_name,
        any_value(fields) FILTER (record_no = 0 AND complete) AS header,
        coalesce(bool_and(complete) AND max(len(fields)) = len(header), false) AS readable,
        max(record_no) AS record_count
    FROM files LEFT JOIN csv_rows USING (file_id)
    GROUP BY file_id, folder_date, file_name, role, table_name
), data_files AS (
    SELECT *, [name FOR name, place IN header IF list_position(header, name) = place] AS names
    FROM csv_files WHERE role = 'data'
), places AS (
    SELECT file_id, role, readable, header, unnest(header) AS column_name,
        generate_subscripts(header, 1)::INT AS column_no
    FROM csv_files
), first_places AS (
    SELECT * FROM places WHERE list_position(header, column_name) = column_no
), cells AS (
    SELECT file_id, role, readable, record_no, column_name,
        coalesce(fields[column_no], '') AS field_text,
        CASE WHEN field_text NOT IN (FROM missing_tokens) THEN field_text END AS present
    FROM csv_rows JOIN first_places USING (file_id)
    WHERE record_no > 0
), manifests AS (
    SELECT *, CASE WHEN NOT readable THEN 'unreadable'
        WHEN NOT list_has_all(header, ['TABLE_NAME', 'COLUMN_NAME', 'DATA_TYPE']) THEN 'bad_header'
        END AS problem
    FROM csv_files WHERE role = 'manifest'
), manifest_records AS (
    SELECT folder_date, record_no,
        max(present) FILTER (c.column_name = 'TABLE_NAME') AS table_name,
        max(present) FILTER (c.column_name = 'COLUMN_NAME') AS column_name,
        max(present) FILTER (c.column_name = 'DATA_TYPE') AS data_type
    FROM manifests JOIN cells c USING (file_id)
    WHERE problem IS NULL
    GROUP BY folder_date, record_no
), entries AS (
    SELECT *, regexp_matches(lower(data_type), '^\s*numeric') AS is_numeric,
        regexp_extract(lower(data_type), 'numeric\((\d+)\s*,\s*(\d+)\)', ['p', 's']) AS size,
        CASE WHEN is_numeric THEN coalesce(try_cast(size['p'] AS HUGEINT), 38) END AS digits,
        CASE WHEN is_numeric THEN coalesce(try_cast(size['s'] AS HUGEINT), 18) END AS scale,
        CASE WHEN is_numeric THEN 'decimal(' || digits || ',' || scale || ')'
            WHEN data_type ILIKE '%varchar%' OR data_type ILIKE '%text%' THEN 'string'
            WHEN data_type ILIKE '%date%' THEN 'date'
            WHEN data_type ILIKE '%timestamp%' THEN 'timestamp_ntz'
            ELSE 'string' END AS column_type
    FROM manifest_records
), entry_pairs AS (
    SELECT later.*, earlier.table_name AS earlier_table, earlier.column_name AS earlier_column
    FROM entries later JOIN entries earlier
        ON earlier.folder_date = later.folder_date AND earlier.record_no < later.record_no
        AND lower(earlier.table_name) = lower(later.table_name)
), problems (folder_date, record_no, problem) AS (
    SELECT folder_date, 0::BIGINT, 'no_manifest' FROM files ANTI JOIN manifests USING (folder_date)
    UNION SELECT folder_date, 0, problem FROM manifests WHERE problem IS NOT NULL
    UNION SELECT folder_date, record_no, 'missing_column_name' FROM entries
        WHERE table_name IS NOT NULL AND column_name IS NULL
    UNION SELECT folder_date, record_no, 'bad_decimal' FROM entries
        WHERE table_name IS NOT NULL AND (digits NOT BETWEEN 1 AND 38 OR scale > digits)
    UNION SELECT folder_date, record_no, 'repeated_column' FROM entry_pairs
        WHERE earlier_table = table_name AND lower(earlier_column) = lower(column_name)
    UNION SELECT folder_date, record_no, 'table_case' FROM entry_pairs
        WHERE earlier_table <> table_name
), usable_folders AS (
    SELECT folder_date FROM manifests ANTI JOIN problems USING (folder_date)
), declared AS (
    SELECT folder_date, table_name, column_name, column_type,
        (row_number() OVER (PARTITION BY folder_date, table_name ORDER BY record_no))::INT
            AS column_no
    FROM entries JOIN usable_folders USING (folder_date)
    WHERE table_name IS NOT NULL
), declared_tables AS (
    SELECT folder_date, table_name, list(column_name ORDER BY column_no) AS expected,
        list(column_type ORDER BY column_no) AS types
    FROM declared GROUP BY ALL
), ledger_tables (table_name, expected, types) AS (
    VALUES
        ('MEMBERS', ['MEMBER_GUID', 'FIRST_NAME', 'LAST_NAME', 'DOB'],
            ['string', 'string', 'string', 'date']),
        ('ACCOUNTS', ['ACCOUNT_GUID', 'MEMBER_GUID', 'CREATION_DATE'],
            ['string', 'string', 'date']),
        ('CHECKING', ['ACCOUNT_GUID', 'STARTING_BALANCE'], ['string', 'decimal(38,2)']),
        ('LOANS', ['ACCOUNT_GUID', 'STARTING_DEBT'], ['string', 'decimal(38,2)']),
        ('TRANSACTIONS', ['ACCOUNT_GUID', 'TRANSACTION_AMOUNT', 'POST_DATE'],
            ['string', 'decimal(38,2)', 'date']),
        ('CUSTOM_FIELDS', ['CUSTOM_GUID', 'CUSTOM_DATE', 'CUSTOM_TEXT', 'CUSTOM_NUMERIC'],
            ['string', 'date', 'string', 'decimal(38,4)'])
), expectations AS (
    -- A file is judged twice: by its folder's manifest, and by the ledger's own columns.
    SELECT *, [name FOR name IN expected IF NOT list_contains(header, name)] AS missing,
        [name FOR name IN names IF NOT list_contains(expected, name)] AS extra
    FROM (
        SELECT 'manifest' AS basis, *
        FROM data_files JOIN declared_tables USING (folder_date, table_name)
        UNION ALL BY NAME
        SELECT 'ledger' AS basis, * FROM data_files JOIN ledger_tables USING (table_name)
    )
), spelt_cells AS (
    SELECT basis, file_id, record_no, column_name, column_type, field_text, present,
        trim(present, ' ') AS word,
        try_cast(regexp_extract(column_type, '(\d+),(\d+)', 1) AS INT) AS digits,
        try_cast(regexp_extract(column_type, '(\d+),(\d+)', 2) AS INT) AS scale,
        CASE WHEN regexp_full_match(word, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN
            regexp_extract(
                word, '(-?)\+?(\d*)\.?(\d*)[eE]?(.*)', ['sign', 'whole', 'part', 'power']
            )
        END AS number
    FROM (
        SELECT basis, file_id, unnest(expected) AS column_name, unnest(types) AS column_type
        FROM expectations
    )
    JOIN cells USING (file_id, column_name)
), scaled_cells AS (
    -- A number's digits up to its last kept place, plus one if the next digit is 5 or more.
    SELECT *,
        length(number.whole) + coalesce(try_cast(number.power AS DOUBLE), 0) AS before_point,
        least(greatest(before_point + scale, -1), 999)::INT AS kept,
        rpad('00' || number.whole || number.part, kept + 3, '0') AS padded,
        (try_cast(padded[:-2] AS HUGEINT) + (padded[-1] >= '5')::INT)::VARCHAR AS units,
        CASE WHEN column_type NOT IN ('date', 'timestamp_ntz') THEN NULL
            WHEN regexp_full_match(
                word, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?'
            ) THEN try_cast(word AS TIMESTAMP)
            WHEN regexp_full_match(word, '\d\d?/\d\d?/\d{4}') THEN try_strptime(word, '%m/%d/%Y')
            WHEN regexp_full_match(word, '\d{8}') THEN try_strptime(word, '%Y%m%d')
        END AS moment
    FROM spelt_cells
), typed_cells AS (
    SELECT basis, file_id, record_no, column_name, column_type, field_text,
        CASE WHEN column_type = 'string' THEN present
            WHEN column_type = 'date' AND year(moment) > 0 THEN strftime(moment, '%Y-%m-%d')
            WHEN year(moment) > 0 THEN strftime(moment, '%Y-%m-%d %H:%M:%S.%f')
            WHEN length(units) <= digits THEN if(units = '0', '', number.sign)
                || if(length(units) > scale, left(units, length(units) - scale), '0')
                || if(scale = 0, '', '.' || lpad(right(units, scale), scale, '0'))
        END AS typed_value,
        present IS NULL OR typed_value IS NOT NULL AS valid
    FROM scaled_cells
), verdicts AS (
    SELECT *, coalesce(invalid, 0) AS rows_invalid,
        readable AND missing = [] AS has_columns, has_columns AND rows_invalid = 0 AS fits
    FROM expectations LEFT JOIN (
        SELECT basis, file_id, count(DISTINCT record_no) AS invalid
        FROM typed_cells WHERE NOT valid GROUP BY ALL
    ) USING (basis, file_id)
), typed_records AS (
    SELECT basis, file_id, record_no,
        max(typed_value) FILTER (column_name = 'ACCOUNT_GUID') AS account_guid,
        max(typed_value) FILTER (column_name = 'MEMBER_GUID') AS member_guid,
        max(typed_value) FILTER (column_name = 'FIRST_NAME') AS first_name,
        max(typed_value) FILTER (column_name = 'LAST_NAME') AS last_name,
        try_cast(max(typed_value) FILTER (
            column_name IN ('DOB', 'CREATION_DATE', 'POST_DATE')
        ) AS DATE) AS day,
        try_cast(max(typed_value) FILTER (
            column_name IN ('STARTING_BALANCE', 'STARTING_DEBT', 'TRANSACTION_AMOUNT')
        ) AS DECIMAL(38, 2)) AS amount
    FROM typed_cells GROUP BY ALL
), good_files AS (
    SELECT * FROM verdicts WHERE basis = 'ledger' AND fits
), good_records AS (
    SELECT folder_date, file_name, table_name, typed_records.*
    FROM good_files JOIN typed_records USING (basis, file_id)
), newest_files AS (
    SELECT * FROM verdicts
    WHERE basis = 'manifest' AND fits AND folder_date = (SELECT max(folder_date) FROM files)
)
