-- First and last day of date and timestamp columns.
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
    UNION ALL
    SELECT 'orders', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM orders) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'events', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM events) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
), cells AS (
    SELECT table_name, column_name, data_type, value
    FROM all_cells JOIN information_schema.columns USING (table_name, column_name)
)
SELECT table_name, column_name, count(value) AS value_count,
       min(try_cast(value AS DATE)) AS min_date, max(try_cast(value AS DATE)) AS max_date
FROM cells WHERE regexp_matches(data_type, 'DATE|TIMESTAMP') GROUP BY ALL
