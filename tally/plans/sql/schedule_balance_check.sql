-- Expected balance per drawn account and run.
WITH p AS (
    SELECT d.run_id, d.draw_seq, t.seq, d.customer_id, t.transaction_type, t.amount, t.is_fraud,
           d.run_started + to_milliseconds(t.offset_ms) AS transaction_time
    FROM account_draws d JOIN posting_templates t ON d.template_id = t.template_id
),
dr AS (SELECT run_id, customer_id, COUNT(*) AS draws FROM account_draws GROUP BY 1, 2),
pe AS (SELECT run_id, customer_id, COUNT(*) AS postings,
              SUM(CASE WHEN is_fraud THEN 0
                       WHEN transaction_type = 'WITHDRAW' THEN -CAST(CAST(amount AS VARCHAR) AS DECIMAL(18, 2))
                       ELSE CAST(CAST(amount AS VARCHAR) AS DECIMAL(18, 2)) END) AS balance
       FROM p GROUP BY 1, 2)
SELECT dr.run_id, dr.customer_id, dr.draws, COALESCE(pe.postings, 0) AS postings,
       CAST(COALESCE(pe.balance, 0) AS DECIMAL(38, 2)) AS balance
FROM dr LEFT JOIN pe USING (run_id, customer_id)
