-- What assign_shared_column_keys may draw, with relative chances: any account, then any currency of its company.
SELECT co_code, account_id, currency_code, 1 / count(*) OVER (PARTITION BY account_id) AS chance
FROM bank_account JOIN bank_customer USING (customer_id) JOIN bank_currency USING (co_code)
WHERE co_code <> '' AND currency_code <> ''
