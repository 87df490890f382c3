-- Customers where the serving table disagrees with a recomputation.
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
bal AS (
    SELECT customer_id,
           CAST(SUM(CASE WHEN transaction_type = 'WITHDRAW' THEN -amount ELSE amount END)
                AS DECIMAL(38, 2)) AS balance
    FROM counted GROUP BY customer_id
),
j AS (SELECT COALESCE(b.customer_id, s.customer_id) AS customer_id, s.amount AS served, b.balance AS recomputed
      FROM bal b FULL OUTER JOIN served_balances s ON b.customer_id = s.customer_id)
SELECT customer_id, served, CAST(recomputed AS DOUBLE) AS recomputed,
       CASE WHEN recomputed IS NULL THEN 'missing_recomputed'
            WHEN served IS NULL THEN 'missing_served'
            ELSE 'differs' END AS status
FROM j
WHERE recomputed IS NULL OR served IS NULL
   OR TRY_CAST(CAST(served AS VARCHAR) AS DECIMAL(18, 2)) IS DISTINCT FROM recomputed
