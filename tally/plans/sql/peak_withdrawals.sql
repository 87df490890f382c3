-- Largest sum of a customer's withdrawals within any 24 hours, by a sliding window over whole milliseconds.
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
w AS (
    SELECT customer_id, transaction_time AS ended, SUM(amount) OVER last_day AS total, COUNT(*) OVER last_day AS n
    FROM counted
    WHERE transaction_type = 'WITHDRAW'
    WINDOW last_day AS (PARTITION BY customer_id ORDER BY transaction_time
                        RANGE BETWEEN INTERVAL 86399999 MILLISECONDS PRECEDING AND CURRENT ROW)
)
SELECT DISTINCT ON (customer_id) customer_id, CAST(total AS DECIMAL(38, 2)) AS peak_amount, ended AS peak_at, n AS peak_rows
FROM w
ORDER BY customer_id, total DESC, ended
