-- Usable and distinct values of each primary-key column.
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
)
SELECT table_name, column_name,
       count(nullif(value, '')) AS pool_size, count(DISTINCT nullif(value, '')) AS distinct_values
FROM cells JOIN catalog_columns USING (table_name, column_name)
WHERE table_schema = 'bank' AND pk_position > 0 GROUP BY ALL
