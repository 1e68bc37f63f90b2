-- Child rows per row of the first parent. The two excluded keys are the deferred ones.
WITH counts(table_name, n) AS (
    SELECT 'bank_company', count(*) FROM bank_company
    UNION ALL SELECT 'bank_currency', count(*) FROM bank_currency
    UNION ALL SELECT 'bank_customer', count(*) FROM bank_customer
    UNION ALL SELECT 'bank_account', count(*) FROM bank_account
    UNION ALL SELECT 'bank_account_details', count(*) FROM bank_account_details
    UNION ALL SELECT 'bank_arrangement', count(*) FROM bank_arrangement
    UNION ALL SELECT 'bank_atm_transaction', count(*) FROM bank_atm_transaction
), parents AS (
    SELECT table_name, min_by(ref_table, constraint_name) AS first_parent FROM catalog_foreign_keys
    WHERE table_schema = 'bank' AND constraint_name NOT IN ('bank_company_fk1', 'bank_customer_fk2') GROUP BY ALL
)
SELECT parents.table_name, first_parent, coalesce(child.n, 0) AS child_rows, coalesce(parent.n, 0) AS parent_rows,
       IF(child.n > 0 AND parent.n > 0, greatest(1, child.n // parent.n), NULL) AS ratio
FROM parents
LEFT JOIN counts child ON child.table_name = parents.table_name
LEFT JOIN counts parent ON parent.table_name = first_parent
