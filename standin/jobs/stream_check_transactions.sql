-- Repeats, nulls and orphans among the card transactions of each day of arrival.
SELECT loaded_at::DATE AS load_day, count(*) AS row_count, count(*) - count(DISTINCT txn_id) AS surplus_rows,
       count(*) FILTER (account_id IS NULL OR date_time IS NULL) AS null_rows,
       count(account_id) FILTER (account_id NOT IN (SELECT account_id FROM bank_account)) AS orphan_rows
FROM bank_atm_transaction GROUP BY load_day
