-- How the profile of the accounts changed since the prior extract.
WITH all_cells AS (
    SELECT 'prior_account' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM prior_account) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'bank_account', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_account) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
), cells AS (
    SELECT table_name, column_name, data_type, value
    FROM all_cells JOIN information_schema.columns USING (table_name, column_name)
), typed AS (
    SELECT table_name, column_name,
           CASE WHEN regexp_matches(data_type, 'INT|DECIMAL|DOUBLE|FLOAT') THEN 'numeric'
                WHEN regexp_matches(data_type, 'DATE|TIMESTAMP') THEN 'date'
                WHEN data_type = 'BOOLEAN' THEN 'boolean' END AS stored_kind,
           IF(data_type = 'BLOB', lower(hex(try_cast(value AS BLOB))), value) AS text,
           IF(stored_kind = 'numeric' AND isfinite(try_cast(value AS DOUBLE)), try_cast(value AS DOUBLE), NULL) AS x,
           IF(stored_kind = 'date', try_cast(value AS DATE), NULL) AS day
    FROM cells
), profiles AS (
    SELECT table_name, column_name,
           CASE WHEN count(text) = 0 THEN 'null_only' WHEN stored_kind IS NOT NULL THEN stored_kind
                WHEN count(DISTINCT text) <= 50 THEN 'categorical' ELSE 'high_cardinality' END AS kind,
           (count(*) - count(text)) / count(*) AS null_rate, count(text) AS n, favg(x) AS mean, max(day) AS last_day
    FROM typed GROUP BY table_name, column_name, stored_kind
), gaps AS (
    SELECT column_name, abs(sum(IF(table_name = 'bank_account', 1, -1) / n)) AS gap
    FROM typed JOIN profiles USING (table_name, column_name) WHERE text IS NOT NULL GROUP BY column_name, text
), distances AS (
    SELECT column_name, sum(gap) / 2 AS distance FROM gaps GROUP BY ALL
)
SELECT column_name,
       CASE WHEN a.kind IS NULL THEN 'added' WHEN b.kind IS NULL THEN 'dropped'
            WHEN a.kind = b.kind THEN 'same_kind' ELSE 'kind_changed' END AS change_kind,
       a.kind AS old_kind, b.kind AS new_kind, a.null_rate AS old_null_rate, b.null_rate AS new_null_rate,
       IF(a.kind = b.kind, a.mean, NULL) AS old_mean, IF(a.kind = b.kind, b.mean, NULL) AS new_mean,
       (b.last_day - a.last_day)::INT AS last_day_shift,
       IF(a.kind = b.kind AND a.kind IN ('categorical', 'boolean'), distances.distance, NULL) AS distance
FROM (FROM profiles WHERE table_name = 'prior_account') a
FULL JOIN (FROM profiles WHERE table_name = 'bank_account') b USING (column_name)
LEFT JOIN distances USING (column_name)
