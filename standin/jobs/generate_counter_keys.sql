-- Four key counters that advance together.
SELECT i AS posting_no, i::DECIMAL(18, 0) AS ledger_no, i::DOUBLE AS sort_no, printf('LEDG%08d', i) AS voucher_ref
FROM (SELECT row_number() OVER () AS i FROM bank_atm_transaction)
