-- The values at 0-based sorted positions n/4 and 3n/4 of numeric columns.
WITH all_cells AS (
    SELECT 'bank_customer' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_customer) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'bank_account', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_account) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'bank_atm_transaction', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_atm_transaction) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
), cells AS (
    SELECT table_name, column_name, data_type, value
    FROM all_cells JOIN information_schema.columns USING (table_name, column_name)
), numbers AS (
    SELECT table_name, column_name, IF(isfinite(try_cast(value AS DOUBLE)), try_cast(value AS DOUBLE), NULL) AS x
    FROM cells WHERE regexp_matches(data_type, 'INT|DECIMAL|DOUBLE|FLOAT')
)
SELECT table_name, column_name, count(x) AS value_count,
       round(list(x ORDER BY x NULLS LAST)[count(x) // 4 + 1], 6) AS p25,
       round(list(x ORDER BY x NULLS LAST)[3 * count(x) // 4 + 1], 6) AS p75
FROM numbers GROUP BY table_name, column_name
