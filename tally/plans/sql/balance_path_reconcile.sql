-- Signed-sum balance against joined net balance per customer.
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
d AS (SELECT customer_id, SUM(amount) AS amount FROM counted
      WHERE transaction_type = 'WITHDRAW' GROUP BY customer_id),
c AS (SELECT customer_id, SUM(amount) AS amount FROM counted
      WHERE transaction_type <> 'WITHDRAW' GROUP BY customer_id),
net AS (SELECT c.customer_id, c.amount - d.amount AS balance FROM c JOIN d USING (customer_id))
SELECT COALESCE(bal.customer_id, net.customer_id) AS customer_id,
       CAST(bal.balance AS DOUBLE) AS signed_balance, CAST(net.balance AS DOUBLE) AS net_balance,
       CASE WHEN bal.balance IS NOT NULL AND net.balance IS NOT NULL AND bal.balance = net.balance THEN 'match'
            WHEN net.balance IS NULL THEN 'missing_in_net'
            WHEN bal.balance IS NULL THEN 'missing_in_signed'
            ELSE 'differs' END AS status
FROM bal FULL OUTER JOIN net ON bal.customer_id = net.customer_id
