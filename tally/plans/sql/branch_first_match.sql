-- Records sent to the first matching branch: fraud, then valid.
WITH raw AS (
    SELECT DISTINCT src_partition, src_offset, log_time, transaction_type, customer_id,
           amount, is_fraud, transaction_time
    FROM tx_log
)
SELECT src_partition, src_offset, customer_id,
       CASE WHEN is_fraud = true THEN 'fraud' ELSE 'valid' END AS branch
FROM raw WHERE is_fraud IS NOT NULL
