-- Values and weights of text columns with at most 50 distinct values.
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
), frequencies AS (
    SELECT table_name, column_name, value, count(*) AS frequency
    FROM cells WHERE data_type = 'VARCHAR' AND value IS NOT NULL GROUP BY ALL
)
SELECT table_name, column_name,
       row_number() OVER (PARTITION BY table_name, column_name ORDER BY frequency DESC, value)::INT AS value_rank,
       value AS category, frequency,
       (2000000 * frequency + sum(frequency) OVER whole) // (2 * sum(frequency) OVER whole) / 1e6 AS weight,
       count(*) OVER whole AS cardinality
FROM frequencies
WINDOW whole AS (PARTITION BY table_name, column_name)
QUALIFY cardinality <= 50
