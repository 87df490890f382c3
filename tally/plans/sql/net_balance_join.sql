-- Credit total minus debit total for customers with both sides.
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
),
counted AS (SELECT * FROM tx WHERE NOT is_fraud),
d AS (SELECT customer_id, SUM(amount) AS amount FROM counted
      WHERE transaction_type = 'WITHDRAW' GROUP BY customer_id),
c AS (SELECT customer_id, SUM(amount) AS amount FROM counted
      WHERE transaction_type <> 'WITHDRAW' GROUP BY customer_id)
SELECT c.customer_id, CAST(c.amount - d.amount AS DOUBLE) AS balance
FROM c JOIN d ON c.customer_id = d.customer_id
