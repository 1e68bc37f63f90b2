-- The profile of every column of the stored tables.
WITH all_cells AS (
    SELECT 'bank_company' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_company) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'bank_currency', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_currency) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'bank_customer', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_customer) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'bank_account', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_account) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'bank_account_details', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_account_details) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'bank_arrangement', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_arrangement) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'bank_atm_transaction', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_atm_transaction) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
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
), counted AS (
    SELECT *, count(text) OVER (PARTITION BY table_name, column_name, text) AS frequency,
           x - avg(x) OVER (PARTITION BY table_name, column_name) AS deviation
    FROM typed
)
SELECT table_name, column_name,
       CASE WHEN count(text) = 0 THEN 'null_only' WHEN stored_kind IS NOT NULL THEN stored_kind
            WHEN count(DISTINCT text) <= 50 THEN 'categorical' ELSE 'high_cardinality' END AS kind,
       (20000 * (count(*) - count(text)) + count(*)) // (2 * count(*)) / 1e4 AS null_rate,
       round(min(x), 6) AS min_value, round(max(x), 6) AS max_value,
       round(favg(x), 6) AS mean_value, round(stddev_pop(deviation), 6) AS stddev_value,
       round(list(x ORDER BY x NULLS LAST)[count(x) // 4 + 1], 6) AS p25,
       round(list(x ORDER BY x NULLS LAST)[3 * count(x) // 4 + 1], 6) AS p75,
       IF(kind = 'boolean', (20000 * count_if(text = 'true') + count(text)) // (2 * count(text)) / 1e4, NULL)
           AS true_ratio,
       min(day) AS min_date, max(day) AS max_date,
       IF(stored_kind IS NULL, nullif(count(DISTINCT text), 0), NULL) AS cardinality,
       IF(stored_kind IS NULL, first(text ORDER BY frequency DESC, text), NULL) AS top_value,
       IF(kind = 'high_cardinality', sum(20 * length(text) + 1) // (2 * count(text)) / 1e1, NULL) AS avg_length
FROM counted GROUP BY table_name, column_name, stored_kind
