-- Lowest running balance per customer and when it was first reached.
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
s AS (SELECT customer_id, src_partition, src_offset, transaction_time,
             CASE WHEN transaction_type = 'WITHDRAW' THEN -amount ELSE amount END AS signed_amount
      FROM counted),
r AS (SELECT *, SUM(signed_amount) OVER (PARTITION BY customer_id
            ORDER BY transaction_time, src_partition, src_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance_after
      FROM s)
SELECT customer_id, CAST(MIN(balance_after) AS DECIMAL(38, 2)) AS min_balance,
       arg_min(transaction_time, (balance_after, transaction_time, src_partition, src_offset)) AS min_at,
       COUNT(*) FILTER (WHERE balance_after < 0) AS negative_rows
FROM r GROUP BY customer_id
