-- Published signed-sum balances that disagree with a recomputation.
WITH raw AS (
    SELECT DISTINCT src_partition, src_offset, log_time, transaction_type, customer_id,
           amount, is_fraud, transaction_time
    FROM tx_log
),
tx AS (
    SELECT src_partition, src_offset, log_time, transaction_type, customer_id,
           CAST(CAST(COALESCE(amount, 0) AS VARCHAR) AS DECIMAL(18, 2)) AS amount,
           COALESCE(is_fraud, false) AS is_fraud,
           epoch_ms(transaction_time) AS transaction_time
    FROM raw
    WHERE transaction_type IN ('OPENING', 'WITHDRAW', 'DEPOSIT')
      AND customer_id IS NOT NULL
      AND transaction_time IS NOT NULL
      AND NOT isnan(COALESCE(amount, 0))
      AND abs(COALESCE(amount, 0)) < 1e16
),
counted AS (SELECT * FROM tx WHERE NOT is_fraud),
bal AS (
    SELECT customer_id,
           CAST(SUM(CASE WHEN transaction_type = 'WITHDRAW' THEN -amount ELSE amount END)
                AS DECIMAL(38, 2)) AS balance
    FROM counted GROUP BY customer_id
),
c AS (SELECT DISTINCT * FROM balance_changelog WHERE customer_id IS NOT NULL AND amount IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY topic, customer_id
                                   ORDER BY src_offset DESC, src_partition DESC) AS rn FROM c),
pub AS (SELECT customer_id, amount AS published FROM r WHERE rn = 1 AND topic = 'account-balance'),
rec AS (SELECT customer_id, balance AS recomputed FROM bal),
j AS (SELECT COALESCE(rec.customer_id, pub.customer_id) AS customer_id, pub.published, rec.recomputed
      FROM rec FULL OUTER JOIN pub ON rec.customer_id = pub.customer_id)
SELECT customer_id, published, CAST(recomputed AS DOUBLE) AS recomputed,
       CASE WHEN recomputed IS NULL THEN 'missing_recomputed'
            WHEN published IS NULL THEN 'missing_in_changelog'
            ELSE 'differs' END AS status
FROM j
WHERE recomputed IS NULL OR published IS NULL
   OR TRY_CAST(CAST(published AS VARCHAR) AS DECIMAL(18, 2)) IS DISTINCT FROM recomputed
