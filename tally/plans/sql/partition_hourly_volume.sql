-- Records and offset range per partition and arrival hour.
WITH raw AS (
    SELECT DISTINCT src_partition, src_offset, log_time, transaction_type, customer_id,
           amount, is_fraud, transaction_time
    FROM tx_log
)
SELECT src_partition, date_trunc('hour', log_time AT TIME ZONE 'UTC') AS hour,
       COUNT(*) AS records, MIN(src_offset) AS min_offset, MAX(src_offset) AS max_offset
FROM (SELECT DISTINCT src_partition, src_offset, log_time FROM raw)
GROUP BY 1, 2
