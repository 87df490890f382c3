-- Audit line per routed record and record count per route.
WITH raw AS (
    SELECT DISTINCT src_partition, src_offset, log_time, transaction_type, customer_id,
           amount, is_fraud, transaction_time
    FROM tx_log
),
routed AS (
    SELECT src_partition, src_offset, customer_id,
           CASE WHEN is_fraud THEN 'fraud' ELSE 'valid' END AS route
    FROM raw
)
SELECT src_partition, src_offset, route,
       CASE WHEN route = 'fraud' THEN '!! Fraud !!: ' ELSE 'Valid: ' END
           || COALESCE(customer_id, 'null') AS audit,
       COUNT(*) OVER (PARTITION BY route) AS route_records
FROM routed
