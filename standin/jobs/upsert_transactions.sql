-- The highest version of each transaction.
SELECT txn_id, curr_no, loaded_at, account_id, txn_amount, reversal_flag
FROM bank_atm_transaction
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY curr_no DESC, loaded_at DESC) = 1
