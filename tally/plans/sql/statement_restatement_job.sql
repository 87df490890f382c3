-- Closing balances by event day, as known on the arrival day that first had the day and on each that changed it.
WITH raw AS (
    SELECT DISTINCT src_partition, src_offset, log_time, transaction_type, customer_id,
           amount, is_fraud, transaction_time
    FROM tx_log
),
counted AS (
    SELECT customer_id, transaction_type, log_time,
           CAST(CAST(COALESCE(amount, 0) AS VARCHAR) AS DECIMAL(18, 2)) AS amount,
           epoch_ms(transaction_time) AS transaction_time
    FROM raw
    WHERE transaction_type IN ('OPENING', 'WITHDRAW', 'DEPOSIT')
      AND customer_id IS NOT NULL
      AND transaction_time IS NOT NULL
      AND NOT isnan(COALESCE(amount, 0))
      AND abs(COALESCE(amount, 0)) < 1e16
      AND NOT COALESCE(is_fraud, false)
),
nets AS (
    SELECT customer_id, CAST(transaction_time AS DATE) AS day, CAST(log_time AT TIME ZONE 'UTC' AS DATE) AS arrived,
           SUM(CASE WHEN transaction_type = 'WITHDRAW' THEN -amount ELSE amount END) AS net
    FROM counted
    GROUP BY ALL
),
days AS (SELECT customer_id, day, MIN(arrived) AS first FROM nets GROUP BY ALL),
arrivals AS (SELECT DISTINCT customer_id, arrived FROM nets),
known AS (
    SELECT d.customer_id, d.day, d.first, a.arrived AS issued, SUM(n.net) AS closing
    FROM days d
    JOIN arrivals a ON a.customer_id = d.customer_id AND a.arrived >= d.first
    JOIN nets n ON n.customer_id = d.customer_id AND n.day <= d.day AND n.arrived <= a.arrived
    GROUP BY ALL
),
compared AS (
    SELECT *, LAG(closing) OVER (PARTITION BY customer_id, day ORDER BY issued) AS before FROM known
)
SELECT customer_id, day, issued, CAST(closing AS DECIMAL(38, 2)) AS closing_balance,
       CAST(before AS DECIMAL(38, 2)) AS previous_balance
FROM compared
WHERE before IS NULL OR before <> closing
