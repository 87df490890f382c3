-- Payload epoch milliseconds to timestamps and back.
WITH raw AS (
    SELECT DISTINCT src_partition, src_offset, log_time, transaction_type, customer_id,
           amount, is_fraud, transaction_time
    FROM tx_log
)
SELECT src_partition, src_offset, transaction_time,
       epoch_ms(transaction_time) AS event_ts,
       epoch_ms(epoch_ms(transaction_time)) AS back_ms
FROM raw WHERE transaction_time IS NOT NULL
