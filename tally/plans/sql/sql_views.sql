-- The withdraws, non_withdraws and net balance relations.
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
w AS (SELECT customer_id, SUM(amount) AS amount FROM counted WHERE transaction_type = 'WITHDRAW' GROUP BY 1),
nw AS (SELECT customer_id, SUM(amount) AS amount FROM counted WHERE transaction_type <> 'WITHDRAW' GROUP BY 1)
SELECT 'withdraws' AS relation, customer_id, CAST(amount AS DOUBLE) AS amount FROM w
UNION ALL SELECT 'non_withdraws', customer_id, CAST(amount AS DOUBLE) FROM nw
UNION ALL SELECT 'account_blnc_ksql', nw.customer_id, CAST(nw.amount - w.amount AS DOUBLE)
FROM nw JOIN w USING (customer_id)
