-- The columns of grow_key_pool that are not drawn: each key's first delivery, and its place in the pool.
SELECT txn_id, date_trunc('month', min(loaded_at))::DATE AS delivery_month,
       row_number() OVER (ORDER BY delivery_month, txn_id) - 1 AS pool_position, pool_position AS first_position
FROM bank_atm_transaction
GROUP BY txn_id
