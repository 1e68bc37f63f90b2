-- Live rows of every declared table.
WITH counts(table_name, n) AS (
    SELECT 'bank_company', count(*) FROM bank_company
    UNION ALL SELECT 'bank_currency', count(*) FROM bank_currency
    UNION ALL SELECT 'bank_customer', count(*) FROM bank_customer
    UNION ALL SELECT 'bank_account', count(*) FROM bank_account
    UNION ALL SELECT 'bank_account_details', count(*) FROM bank_account_details
    UNION ALL SELECT 'bank_arrangement', count(*) FROM bank_arrangement
    UNION ALL SELECT 'bank_atm_transaction', count(*) FROM bank_atm_transaction
)
SELECT DISTINCT table_name, n IS NOT NULL AS is_stored, coalesce(n, 0) AS row_count
FROM catalog_columns LEFT JOIN counts USING (table_name) WHERE table_schema = 'bank'
