-- DuckDB counts edits in bytes, so each pair's letters are first renamed to single bytes.
WITH people AS (
    SELECT member_guid, dob,
        trim(lower(first_name), ' ') || ' ' || trim(lower(last_name), ' ') AS name
    FROM members
), pairs AS (
    SELECT a.member_guid, b.member_guid AS other_guid, a.name, b.name AS other_name,
        list_sort(list_distinct(regexp_extract_all(a.name || b.name, '(?s).'))) AS letters
    FROM people a JOIN people b ON a.dob = b.dob AND a.member_guid < b.member_guid
), renamed AS (
    SELECT *, array_to_string(letters, '') AS wide,
        array_to_string([chr(n::INT) FOR n IN range(1, len(letters) + 1)], '') AS narrow
    FROM pairs
)
SELECT member_guid, other_guid,
    min(levenshtein(translate(name, wide, narrow), translate(other_name, wide, narrow)))::INT
        AS distance
FROM renamed
GROUP BY ALL
HAVING distance <= 2
