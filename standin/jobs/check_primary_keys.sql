-- Missing, null and repeated primary keys.
WITH primary_keys(table_name, key) AS (
    SELECT 'bank_company', co_code::VARCHAR FROM bank_company
    UNION ALL SELECT 'bank_currency', currency_code::VARCHAR FROM bank_currency
    UNION ALL SELECT 'bank_customer', customer_id::VARCHAR FROM bank_customer
    UNION ALL SELECT 'bank_account', account_id::VARCHAR FROM bank_account
    UNION ALL SELECT 'bank_account_details', account_id || '/' || m || '/' || s FROM bank_account_details
    UNION ALL SELECT 'bank_arrangement', arrangement_id::VARCHAR FROM bank_arrangement
    UNION ALL SELECT 'bank_atm_transaction', txn_id::VARCHAR FROM bank_atm_transaction
    UNION ALL SELECT 'lineitem', l_orderkey || '/' || l_linenumber FROM lineitem
), declared AS (
    SELECT table_name, max(pk_position) > 0 AS has_primary_key
    FROM catalog_columns WHERE table_schema = 'bank' GROUP BY ALL
    UNION ALL SELECT 'lineitem', true
), uses AS (
    SELECT table_name, key, count(*) AS n FROM primary_keys GROUP BY ALL
)
SELECT table_name, has_primary_key, coalesce(sum(n), 0)::BIGINT AS row_count,
       IF(has_primary_key, coalesce(sum(n) FILTER (key IS NULL), 0), NULL)::BIGINT AS null_key_rows,
       IF(has_primary_key, count(key) FILTER (n > 1), NULL) AS duplicate_keys,
       IF(has_primary_key, coalesce(sum(n - 1) FILTER (key IS NOT NULL), 0), NULL)::BIGINT AS surplus_rows
FROM declared LEFT JOIN uses USING (table_name) GROUP BY table_name, has_primary_key
