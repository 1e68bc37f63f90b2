-- Every record that the statement table refuses, with its first fault.
WITH records AS (
    SELECT DISTINCT chunk_id, record_no, csv_text FROM stmt_entry_chunks WHERE record_no <> 0
), split AS (
    SELECT *, [
        CASE WHEN raw = '' THEN NULL WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END
        FOR raw IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS f
    FROM records
), checked AS (
    SELECT *, list_position([
        coalesce(regexp_full_match(f[1], '-?\d+') AND try_cast(f[1] AS BIGINT) IS NOT NULL, false),
        coalesce(regexp_full_match(f[2], '-?\d+') AND try_cast(f[2] AS BIGINT) IS NOT NULL, false),
        coalesce(regexp_full_match(f[3], '-?\d{1,10}(\.\d\d?)?'), false),
        coalesce(regexp_full_match(f[4], '\d{4}-\d\d-\d\d') AND try_cast(f[4] AS DATE)::VARCHAR = f[4], false),
        coalesce(regexp_full_match(f[5], '[\d :-]{19}') AND try_cast(f[5] AS TIMESTAMP)::VARCHAR = f[5], f[5] IS NULL),
        coalesce(f[6] IN ('t', 'f'), true),
        coalesce(length(f[7]) <= 60, true),
        coalesce(regexp_full_match(f[8], '\\x([0-9a-fA-F]{2})*'), true)
    ], false) AS faulty
    FROM split
), screened AS (
    SELECT *, CASE
        WHEN len(f) <> 8 THEN 'field_count'
        WHEN faulty IS NOT NULL THEN IF(f[faulty] IS NULL, 'null_value', 'bad_value')
        WHEN row_number() OVER (PARTITION BY len(f), faulty, try_cast(f[1] AS BIGINT) ORDER BY chunk_id, record_no) > 1
        THEN 'duplicate_key' END AS reason
    FROM checked
)
SELECT chunk_id, record_no, reason, column_name, csv_text
FROM screened LEFT JOIN (FROM catalog_columns WHERE table_schema = 'bank' AND table_name = 'bank_stmt_entry')
    ON len(f) = 8 AND ordinal_position = coalesce(faulty, 1)
WHERE reason IS NOT NULL
