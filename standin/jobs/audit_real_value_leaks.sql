-- Values among a column's 50 commonest that a single row has.
WITH cells(table_name, source_key, column_name, value) AS (
    SELECT 'bank_customer' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_customer)
    UNPIVOT (value FOR column_name IN (* EXCLUDE customer_id))
    UNION ALL
    SELECT 'bank_account', * FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_account)
    UNPIVOT (value FOR column_name IN (* EXCLUDE account_id))
    UNION ALL
    SELECT 'bank_arrangement', * FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_arrangement)
    UNPIVOT (value FOR column_name IN (* EXCLUDE arrangement_id))
)
SELECT table_name, column_name, min(source_key) AS source_key, value AS leaked_value
FROM cells JOIN information_schema.columns USING (table_name, column_name)
WHERE data_type = 'VARCHAR'
GROUP BY table_name, column_name, value
QUALIFY count(*) = 1 AND row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, value) <= 50
