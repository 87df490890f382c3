-- Per arrival day, valid rows, rows over an hour late and the largest lag.
WITH raw AS (
    SELECT DISTINCT src_partition, src_offset, log_time, transaction_type, customer_id,
           amount, is_fraud, transaction_time
    FROM tx_log
),
tx AS (
    SELECT src_partition, src_offset, log_time, transaction_type, customer_id,
           CAST(CAST(COALESCE(amount, 0) AS VARCHAR) AS DECIMAL(18, 2)) AS amount,
           COALESCE(is_fraud, false) AS is_fraud,
           epoch_ms(transaction_time) AS transaction_time
    FROM raw
    WHERE transaction_type IN ('OPENING', 'WITHDRAW', 'DEPOSIT')
      AND customer_id IS NOT NULL
      AND transaction_time IS NOT NULL
      AND NOT isnan(COALESCE(amount, 0))
      AND abs(COALESCE(amount, 0)) < 1e16
)
SELECT CAST(log_time AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS rows_total,
       COUNT(*) FILTER (WHERE epoch_ms(log_time) - epoch_ms(transaction_time) > 3600000) AS late_rows,
       MAX(epoch_ms(log_time) - epoch_ms(transaction_time)) AS max_lag_ms
FROM tx GROUP BY 1
