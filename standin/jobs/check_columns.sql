-- Values that break the declared NOT NULL, length or numeric range.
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
), declared AS (
    SELECT *, regexp_extract_all(declared_type, '\d+')::INT[] AS sizes FROM catalog_columns WHERE table_schema = 'bank'
)
SELECT table_name, column_name,
       count(*) FILTER (value IS NULL AND NOT is_nullable) AS null_violations,
       count(*) FILTER (declared_type LIKE '%char(%' AND length(value) > sizes[1]) AS length_violations,
       count(*) FILTER (
           CASE WHEN declared_type = 'int2' THEN try_cast(value AS BIGINT) NOT BETWEEN -32768 AND 32767
                WHEN declared_type = 'int4' THEN try_cast(value AS BIGINT) NOT BETWEEN -2147483648 AND 2147483647
                WHEN declared_type LIKE 'numeric%'
                THEN trunc(abs(try_cast(value AS DECIMAL(38, 6)))) >= (10 ** (sizes[1] - sizes[2]))::HUGEINT END
       ) AS range_violations
FROM cells JOIN declared USING (table_name, column_name) GROUP BY ALL
