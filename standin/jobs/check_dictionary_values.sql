-- Stored and listed values of the text columns that have a dictionary list.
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
), columns AS (
    SELECT table_name, column_name FROM catalog_columns WHERE table_schema = 'bank' AND pk_position = 0
    INTERSECT SELECT table_name, column_name FROM cells WHERE data_type = 'VARCHAR'
    EXCEPT SELECT table_name, column_name FROM catalog_foreign_keys WHERE table_schema = 'bank'
), lists AS (
    SELECT table_name, column_name, choices
    FROM columns JOIN domain_lists ON CASE tier
        WHEN 'table' THEN starts_with(table_name, lower(table_prefix)) AND column_name = lower(name_pattern)
        WHEN 'exact' THEN column_name = lower(name_pattern)
        WHEN 'suffix' THEN ends_with(column_name, lower(name_pattern))
        ELSE contains(column_name, lower(name_pattern)) END
    WHERE domain_name = 'retail_bank'
    QUALIFY len(choices) > 0 AND 1 = row_number() OVER (
        PARTITION BY table_name, column_name
        ORDER BY list_position(['table', 'exact', 'suffix', 'substring'], tier), rule_no
    )
), both_sides AS (
    SELECT table_name, column_name, unnest(choices) AS code_value, true AS listed FROM lists
    UNION ALL
    SELECT table_name, column_name, value, false FROM cells JOIN lists USING (table_name, column_name)
)
SELECT table_name, column_name, code_value, bool_or(listed) AS is_listed, count(*) FILTER (NOT listed) AS stored_rows
FROM both_sides WHERE code_value IS NOT NULL GROUP BY ALL
