-- The outcome of each delivered account and card transaction, with the limits of schema bank written out.
WITH old_accounts AS (
    SELECT account_id FROM bank_account SEMI JOIN prior_account USING (account_id)
), accounts AS (
    SELECT account_id, curr_no,
           CASE
               WHEN customer_id IS NULL OR currency IS NULL OR opening_date IS NULL
                   OR length(currency) > 12 OR length(account_title) > 70 OR length(account_status) > 10
                   OR length(customer_type) > 12 OR length(open_channel) > 10
                   OR abs(working_balance) >= 1e10 OR curr_no NOT BETWEEN -32768 AND 32767 THEN 'bad_value'
               WHEN customer_id NOT IN (SELECT customer_id FROM bank_customer)
                   OR currency NOT IN (SELECT currency_code FROM bank_currency) THEN 'orphan'
               ELSE 'loaded'
           END AS outcome
    FROM bank_account ANTI JOIN prior_account USING (account_id)
), transactions AS (
    SELECT txn_id, curr_no, loaded_at,
           CASE
               WHEN txn_id IN (SELECT txn_id FROM bank_atm_transaction WHERE loaded_at < '2023-12-25') THEN 'stored_key'
               WHEN account_id IS NULL OR date_time IS NULL
                   OR length(currency) > 12 OR length(transaction_type) > 20 OR length(reversal_flag) > 1
                   OR length(merchant_id) > 16 OR length(narrative) > 80 OR abs(txn_amount) >= 1e7 THEN 'bad_value'
               WHEN account_id NOT IN (FROM old_accounts UNION SELECT account_id FROM accounts WHERE outcome = 'loaded')
                   OR currency IS NOT NULL AND currency NOT IN (SELECT currency_code FROM bank_currency) THEN 'orphan'
           END AS fault
    FROM bank_atm_transaction
    WHERE loaded_at >= '2023-12-25'
)
SELECT 'bank_account' AS table_name, account_id AS row_id, curr_no, NULL::TIMESTAMP AS loaded_at, outcome FROM accounts
UNION ALL
SELECT 'bank_atm_transaction', txn_id, curr_no, loaded_at,
       coalesce(fault, if(row_number() OVER rivals = 1, 'loaded', 'repeated_key'))
FROM transactions
WINDOW rivals AS (PARTITION BY txn_id, fault ORDER BY loaded_at, curr_no)
