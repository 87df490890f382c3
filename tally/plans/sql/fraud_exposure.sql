-- Flagged debits and credits per customer and the flagged share.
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
SELECT customer_id, COUNT(*) FILTER (WHERE is_fraud) AS fraud_rows,
       CAST(COALESCE(SUM(amount) FILTER (WHERE is_fraud AND transaction_type = 'WITHDRAW'), 0) AS DECIMAL(38, 2)) AS fraud_debit,
       CAST(COALESCE(SUM(amount) FILTER (WHERE is_fraud AND transaction_type <> 'WITHDRAW'), 0) AS DECIMAL(38, 2)) AS fraud_credit,
       COUNT(*) FILTER (WHERE is_fraud) / COUNT(*) AS fraud_share
FROM tx GROUP BY customer_id HAVING COUNT(*) FILTER (WHERE is_fraud) > 0
