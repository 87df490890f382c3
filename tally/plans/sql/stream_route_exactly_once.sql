-- Each distinct position once, routed by its flag.
WITH raw AS (
    SELECT DISTINCT src_partition, src_offset, log_time, transaction_type, customer_id,
           amount, is_fraud, transaction_time
    FROM tx_log
)
SELECT src_partition, src_offset, customer_id, transaction_type, amount, is_fraud, transaction_time,
       CASE WHEN is_fraud THEN 'fraud' ELSE 'valid' END AS route
FROM raw
