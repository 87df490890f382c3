-- Records failing conformance with the first reason.
WITH raw AS (
    SELECT DISTINCT src_partition, src_offset, log_time, transaction_type, customer_id,
           amount, is_fraud, transaction_time
    FROM tx_log
),
r AS (
    SELECT *,
           CASE WHEN transaction_type IS NULL
                     OR transaction_type NOT IN ('OPENING', 'WITHDRAW', 'DEPOSIT') THEN 'bad_type'
                WHEN customer_id IS NULL THEN 'null_customer'
                WHEN transaction_time IS NULL THEN 'null_time'
                WHEN transaction_time NOT BETWEEN -9223372036854775 AND 9223372036854775 THEN 'bad_time'
                WHEN isnan(COALESCE(amount, 0)) OR abs(COALESCE(amount, 0)) >= 1e16 THEN 'bad_amount'
           END AS reject_reason
    FROM raw
)
SELECT src_partition, src_offset, reject_reason, transaction_type, customer_id, amount,
       is_fraud, transaction_time
FROM r WHERE reject_reason IS NOT NULL
