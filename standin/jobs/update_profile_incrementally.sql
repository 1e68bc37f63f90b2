-- Category weights over everything loaded up to each month's end.
WITH deliveries AS (
    SELECT date_trunc('month', loaded_at)::DATE AS month, transaction_type, currency, reversal_flag
    FROM bank_atm_transaction
), so_far AS (
    SELECT delivery_month, column_name, category, count(*) AS frequency
    FROM (SELECT DISTINCT month AS delivery_month FROM deliveries)
    JOIN (FROM deliveries UNPIVOT (category FOR column_name IN (* EXCLUDE month))) ON month <= delivery_month
    GROUP BY ALL
)
SELECT *, (2000000 * frequency + sum(frequency) OVER whole) // (2 * sum(frequency) OVER whole) / 1e6 AS weight
FROM so_far WINDOW whole AS (PARTITION BY delivery_month, column_name)
