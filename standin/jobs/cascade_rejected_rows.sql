-- Orphans, and all rows that lead to one.
WITH RECURSIVE orphaned AS (
    SELECT customer_id FROM bank_customer
    WHERE co_code NOT IN (SELECT co_code FROM bank_company)
       OR rel_customer NOT IN (SELECT customer_id FROM bank_customer)
), customers(row_id, depth) AS (
    SELECT customer_id, 0 FROM orphaned
    UNION ALL
    SELECT customer_id, depth + 1 FROM bank_customer JOIN customers ON rel_customer = row_id
    WHERE customer_id NOT IN (FROM orphaned)
), accounts AS (
    SELECT account_id AS row_id, IF(
        customer_id NOT IN (SELECT customer_id FROM bank_customer)
        OR currency NOT IN (SELECT currency_code FROM bank_currency), 0, customers.depth + 1
    ) AS depth
    FROM bank_account LEFT JOIN customers ON customer_id = customers.row_id
), transactions AS (
    SELECT txn_id AS row_id, IF(
        account_id NOT IN (SELECT account_id FROM bank_account)
        OR currency NOT IN (SELECT currency_code FROM bank_currency), 0, accounts.depth + 1
    ) AS depth
    FROM bank_atm_transaction LEFT JOIN accounts ON account_id = accounts.row_id
)
SELECT 'bank_customer' AS table_name, row_id, depth FROM customers
UNION ALL SELECT 'bank_account', row_id, depth FROM accounts WHERE depth IS NOT NULL
UNION ALL SELECT 'bank_atm_transaction', row_id, min(depth) FROM transactions WHERE depth IS NOT NULL GROUP BY row_id
