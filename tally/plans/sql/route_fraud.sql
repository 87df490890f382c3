-- Every record routed 'fraud' when flagged, else 'valid'.
WITH raw AS (
    SELECT DISTINCT src_partition, src_offset, log_time, transaction_type, customer_id,
           amount, is_fraud, transaction_time
    FROM tx_log
)
SELECT src_partition, src_offset, customer_id, is_fraud,
       CASE WHEN is_fraud THEN 'fraud' ELSE 'valid' END AS route
FROM raw
