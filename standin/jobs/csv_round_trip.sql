-- The customers, unchanged by their way through CSV.
SELECT * FROM bank_customer
