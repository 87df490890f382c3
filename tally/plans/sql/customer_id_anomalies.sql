-- Customer ids that are not clean digit strings.
WITH raw AS (
    SELECT DISTINCT src_partition, src_offset, log_time, transaction_type, customer_id,
           amount, is_fraud, transaction_time
    FROM tx_log
),
ids AS (
    SELECT customer_id, COUNT(*) AS records
    FROM (SELECT DISTINCT src_partition, src_offset, customer_id FROM raw)
    WHERE customer_id IS NOT NULL
      AND NOT regexp_full_match(customer_id, '[0-9]{1,64}')
    GROUP BY customer_id
)
SELECT customer_id,
       CASE WHEN length(customer_id) = 0 THEN 'empty'
            WHEN regexp_matches(customer_id, '^\s|\s$') THEN 'padded'
            WHEN regexp_matches(customer_id, '[^\x00-\x7F]') THEN 'non_ascii'
            WHEN length(customer_id) > 64 THEN 'too_long'
            ELSE 'non_digit' END AS problem,
       records
FROM ids
