-- Each day's mix of transaction types against the mix before November.
WITH events AS (
    SELECT date_time::DATE AS event_day, transaction_type FROM bank_atm_transaction WHERE date_time IS NOT NULL
), baseline AS (
    SELECT transaction_type, count(*) / sum(count(*)) OVER () AS share
    FROM events WHERE event_day < DATE '2023-11-01' AND transaction_type IS NOT NULL GROUP BY transaction_type
), days AS (
    SELECT event_day, count(*) AS row_count, count(transaction_type) AS typed FROM events GROUP BY ALL
), mixes AS (
    SELECT event_day, transaction_type, count(transaction_type) AS n FROM events GROUP BY ALL
)
SELECT event_day, row_count, (row_count - typed) / row_count AS null_rate,
       sum(IF(share IS NULL, n, 0))::BIGINT AS unseen_rows,
       (sum(abs(n / nullif(typed, 0) - coalesce(share, 0)))
            + (SELECT sum(share) FROM baseline) - coalesce(sum(share), 0)) / 2 AS distance
FROM days JOIN mixes USING (event_day) LEFT JOIN baseline USING (transaction_type)
GROUP BY event_day, row_count, typed
