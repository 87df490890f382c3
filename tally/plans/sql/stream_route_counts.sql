-- Distinct positions per route.
WITH raw AS (
    SELECT DISTINCT src_partition, src_offset, log_time, transaction_type, customer_id,
           amount, is_fraud, transaction_time
    FROM tx_log
)
SELECT CASE WHEN is_fraud THEN 'fraud' ELSE 'valid' END AS route, COUNT(*) AS records
FROM raw GROUP BY 1
