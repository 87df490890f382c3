-- Every distinct position with 'valid' or its first reject reason.
WITH raw AS (
    SELECT DISTINCT src_partition, src_offset, log_time, transaction_type, customer_id,
           amount, is_fraud, transaction_time
    FROM tx_log
)
SELECT src_partition, src_offset,
       CASE WHEN transaction_type IS NULL
                 OR transaction_type NOT IN ('OPENING', 'WITHDRAW', 'DEPOSIT') THEN 'bad_type'
            WHEN customer_id IS NULL THEN 'null_customer'
            WHEN transaction_time IS NULL THEN 'null_time'
            WHEN isnan(COALESCE(amount, 0)) OR abs(COALESCE(amount, 0)) >= 1e16 THEN 'bad_amount'
            ELSE 'valid' END AS status
FROM raw
