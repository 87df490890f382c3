-- Flagged rows, share and amount per customer and event day.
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
SELECT customer_id, CAST(transaction_time AS DATE) AS day, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE is_fraud) AS flagged_rows,
       COUNT(*) FILTER (WHERE is_fraud) / COUNT(*) AS flagged_share,
       CAST(COALESCE(SUM(amount) FILTER (WHERE is_fraud), 0) AS DECIMAL(38, 2)) AS flagged_amount
FROM tx GROUP BY 1, 2
