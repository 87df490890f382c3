-- Activity profile per customer.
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
SELECT customer_id, MIN(transaction_time) AS first_seen, MAX(transaction_time) AS last_seen,
       COUNT(*) FILTER (WHERE transaction_type = 'OPENING') AS openings,
       COUNT(*) FILTER (WHERE transaction_type = 'DEPOSIT') AS deposits,
       COUNT(*) FILTER (WHERE transaction_type = 'WITHDRAW') AS withdrawals,
       COUNT(*) FILTER (WHERE is_fraud) AS flagged
FROM tx GROUP BY customer_id
