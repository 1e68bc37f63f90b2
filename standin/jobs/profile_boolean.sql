-- How often each boolean column is true.
WITH all_cells AS (
    SELECT 'bank_customer' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_customer) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'bank_account', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_account) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'bank_arrangement', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_arrangement) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'bank_atm_transaction', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_atm_transaction) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
), cells AS (
    SELECT table_name, column_name, data_type, value
    FROM all_cells JOIN information_schema.columns USING (table_name, column_name)
)
SELECT table_name, column_name, count(value) AS value_count, count(*) FILTER (value = 'true') AS true_count,
       (20000 * true_count + value_count) // nullif(2 * value_count, 0) / 1e4 AS true_ratio
FROM cells WHERE data_type = 'BOOLEAN' GROUP BY table_name, column_name
