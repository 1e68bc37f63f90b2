-- What assign_ring_keys may draw, with relative chances: any account and merchant that have met and share
-- a currency, then any currency that they share.
WITH payees AS (
    SELECT DISTINCT account_id, merchant_id FROM bank_atm_transaction WHERE merchant_id <> ''
), wallets AS (
    SELECT DISTINCT account_id, currency FROM bank_atm_transaction WHERE currency <> ''
), tills AS (
    SELECT DISTINCT merchant_id, currency FROM bank_atm_transaction
)
SELECT account_id, merchant_id, currency, 1 / count(*) OVER (PARTITION BY account_id, merchant_id) AS chance
FROM payees JOIN wallets USING (account_id) JOIN tills USING (merchant_id, currency)
