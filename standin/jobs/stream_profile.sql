-- The numeric profile of all card transactions.
WITH numbers AS (
    SELECT column_name, value, IF(isfinite(value), value, NULL) AS x
    FROM (SELECT COLUMNS(['txn_amount', 'fx_rate', 'curr_no'])::DOUBLE FROM bank_atm_transaction)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
)
SELECT column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       round(min(x), 6) AS min_value, round(max(x), 6) AS max_value,
       round(favg(x), 6) AS mean_value, round(stddev_pop(x), 6) AS stddev_value
FROM numbers GROUP BY column_name
