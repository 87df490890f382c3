-- Identical payloads stored at two or more positions.
WITH raw AS (
    SELECT DISTINCT src_partition, src_offset, log_time, transaction_type, customer_id,
           amount, is_fraud, transaction_time
    FROM tx_log
)
SELECT arg_min(src_partition, (src_partition, src_offset)) AS first_partition,
       arg_min(src_offset, (src_partition, src_offset)) AS first_offset,
       transaction_type, customer_id, amount, is_fraud, transaction_time, COUNT(*) AS positions
FROM raw GROUP BY transaction_type, customer_id, amount, is_fraud, transaction_time
HAVING COUNT(*) >= 2
