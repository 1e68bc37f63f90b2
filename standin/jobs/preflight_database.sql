-- Findings on the stored keys, after those that follow from the fixed catalog and settings.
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
), on_rows(finding, table_name, constraint_name, affected_rows) AS (
    SELECT 'null_key', table_name, '', count(*) - count(key) FROM primary_keys GROUP BY table_name
    UNION ALL
    SELECT 'duplicate_key', table_name, '', count(key) - count(DISTINCT key) FROM primary_keys GROUP BY table_name
    UNION ALL
    SELECT 'orphan', constraints.table_name, constraint_name, count(links.key)
    FROM constraints JOIN links USING (constraint_name)
    ANTI JOIN primary_keys parent ON parent.table_name = ref_table AND parent.key = links.key
    GROUP BY constraints.table_name, constraint_name
)
SELECT *, NULL::BIGINT AS affected_rows FROM (VALUES
    ('no_primary_key', 'bank_audit_log', '', 'WARN'),
    ('deferred_key', 'bank_company', 'bank_company_fk1', 'WARN'),
    ('deferred_key', 'bank_customer', 'bank_customer_fk2', 'WARN'),
    ('root_without_anchor', 'bank_sector', '', 'WARN'),
    ('unknown_anchor', 'bank_branch', '', 'FAIL')
) declarations(finding, table_name, constraint_name, severity)
UNION ALL
SELECT finding, table_name, constraint_name, 'FAIL', affected_rows FROM on_rows WHERE affected_rows > 0
