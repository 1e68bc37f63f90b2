-- Two targets after loading the accounts twice on top of the prior extract.
SELECT 'append' AS load_mode, account_id, account_title, account_status, working_balance FROM prior_account
UNION ALL
SELECT unnest(['append', 'append', 'replace']), account_id, account_title, account_status, working_balance
FROM bank_account
