-- The rows of top_up_database that were there before: the key columns of all seven stored tables.
SELECT table_name, false AS is_new, co_code, local_currency, currency_code, customer_id, rel_customer, account_id,
       currency, m, s, arrangement_id, txn_id
FROM (
    SELECT 'bank_company' AS table_name, co_code, local_currency FROM bank_company
    UNION ALL BY NAME SELECT 'bank_currency' AS table_name, currency_code, co_code FROM bank_currency
    UNION ALL BY NAME SELECT 'bank_customer' AS table_name, customer_id, co_code, rel_customer FROM bank_customer
    UNION ALL BY NAME SELECT 'bank_account' AS table_name, account_id, customer_id, currency FROM bank_account
    UNION ALL BY NAME SELECT 'bank_account_details' AS table_name, account_id, m, s FROM bank_account_details
    UNION ALL BY NAME
    SELECT 'bank_arrangement' AS table_name, arrangement_id, customer_id, account_id, m, s FROM bank_arrangement
    UNION ALL BY NAME
    SELECT 'bank_atm_transaction' AS table_name, txn_id, account_id, currency FROM bank_atm_transaction
)
