-- Orphans of every declared foreign key.
WITH primary_keys(table_name, key) AS (
    SELECT 'bank_company', co_code::VARCHAR FROM bank_company
    UNION ALL SELECT 'bank_currency', currency_code::VARCHAR FROM bank_currency
    UNION ALL SELECT 'bank_customer', customer_id::VARCHAR FROM bank_customer
    UNION ALL SELECT 'bank_account', account_id::VARCHAR FROM bank_account
    UNION ALL SELECT 'bank_account_details', account_id || '/' || m || '/' || s FROM bank_account_details
    UNION ALL SELECT 'bank_arrangement', arrangement_id::VARCHAR FROM bank_arrangement
    UNION ALL SELECT 'bank_atm_transaction', txn_id::VARCHAR FROM bank_atm_transaction
), links(constraint_name, key) AS (
    SELECT 'bank_account_fk1', customer_id::VARCHAR FROM bank_account
    UNION ALL SELECT 'bank_account_fk2', currency::VARCHAR FROM bank_account
    UNION ALL SELECT 'bank_account_details_fk1', account_id::VARCHAR FROM bank_account_details
    UNION ALL SELECT 'bank_arrangement_fk1', customer_id::VARCHAR FROM bank_arrangement
    UNION ALL SELECT 'bank_arrangement_fk2', account_id || '/' || m || '/' || s FROM bank_arrangement
    UNION ALL SELECT 'bank_atm_transaction_fk1', account_id::VARCHAR FROM bank_atm_transaction
    UNION ALL SELECT 'bank_atm_transaction_fk2', currency::VARCHAR FROM bank_atm_transaction
    UNION ALL SELECT 'bank_company_fk1', local_currency::VARCHAR FROM bank_company
    UNION ALL SELECT 'bank_currency_fk1', co_code::VARCHAR FROM bank_currency
    UNION ALL SELECT 'bank_customer_fk1', co_code::VARCHAR FROM bank_customer
    UNION ALL SELECT 'bank_customer_fk2', rel_customer::VARCHAR FROM bank_customer
), constraints AS (
    SELECT DISTINCT constraint_name, table_name, ref_table FROM catalog_foreign_keys WHERE table_schema = 'bank'
)
SELECT constraint_name, constraints.table_name, ref_table, true AS parent_known, count(links.key) AS checked_rows,
       count(links.key) FILTER (parent.key IS NULL) AS orphan_rows,
       count(DISTINCT links.key) FILTER (parent.key IS NULL) AS orphan_keys
FROM constraints
LEFT JOIN links USING (constraint_name)
LEFT JOIN (SELECT DISTINCT * FROM primary_keys) parent ON parent.table_name = ref_table AND parent.key = links.key
GROUP BY constraint_name, constraints.table_name, ref_table
