-- What a lenient target, and one that enforces primary keys, hold after a load.
WITH primary_keys(table_name, key) AS (
    SELECT 'bank_company', co_code::VARCHAR FROM bank_company
    UNION ALL SELECT 'bank_currency', currency_code::VARCHAR FROM bank_currency
    UNION ALL SELECT 'bank_customer', customer_id::VARCHAR FROM bank_customer
    UNION ALL SELECT 'bank_account', account_id::VARCHAR FROM bank_account
    UNION ALL SELECT 'bank_account_details', account_id || '/' || m || '/' || s FROM bank_account_details
    UNION ALL SELECT 'bank_arrangement', arrangement_id::VARCHAR FROM bank_arrangement
    UNION ALL SELECT 'bank_atm_transaction', txn_id::VARCHAR FROM bank_atm_transaction
), tables AS (
    SELECT table_name, count(*) AS n, count(DISTINCT key) < count(*) AS is_faulty,
           list_position([
               'bank_company', 'bank_currency', 'bank_customer', 'bank_account',
               'bank_account_details', 'bank_atm_transaction', 'bank_arrangement'
           ], table_name) AS load_position
    FROM primary_keys GROUP BY table_name
), strict AS (
    SELECT *, CASE sign(load_position - min(IF(is_faulty, load_position, NULL)) OVER ())
        WHEN 0 THEN 'failed' WHEN 1 THEN 'skipped' ELSE 'loaded' END AS load_status
    FROM tables
)
SELECT 'lenient' AS target_name, table_name, load_position, 'loaded' AS load_status, n AS rows_in_target FROM tables
UNION ALL
SELECT 'strict', table_name, load_position, load_status, IF(load_status = 'loaded', n, 0) FROM strict
