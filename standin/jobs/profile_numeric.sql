-- Range, mean and population deviation of the finite values of numeric columns.
WITH all_cells AS (
    SELECT 'bank_customer' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_customer) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'bank_account', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_account) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'bank_atm_transaction', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_atm_transaction) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'lineitem', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM lineitem) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
), cells AS (
    SELECT table_name, column_name, data_type, value
    FROM all_cells JOIN information_schema.columns USING (table_name, column_name)
), numbers AS (
    SELECT table_name, column_name, IF(isfinite(try_cast(value AS DOUBLE)), try_cast(value AS DOUBLE), NULL) AS x
    FROM cells WHERE regexp_matches(data_type, 'INT|DECIMAL|DOUBLE|FLOAT')
), centred AS (
    SELECT *, x - avg(x) OVER (PARTITION BY table_name, column_name) AS deviation FROM numbers
)
SELECT table_name, column_name, count(x) AS value_count, round(min(x), 6) AS min_value, round(max(x), 6) AS max_value,
       round(favg(x), 6) AS mean_value, round(stddev_pop(deviation), 6) AS stddev_value
FROM centred GROUP BY ALL
