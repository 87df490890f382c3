-- Every raw transaction type value, its frequency and enum membership.
WITH raw AS (
    SELECT DISTINCT src_partition, src_offset, log_time, transaction_type, customer_id,
           amount, is_fraud, transaction_time
    FROM tx_log
)
SELECT transaction_type, COUNT(*) AS records,
       COALESCE(transaction_type IN ('OPENING', 'WITHDRAW', 'DEPOSIT'), false) AS in_domain
FROM raw GROUP BY transaction_type
