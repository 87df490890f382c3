-- Drawn accounts expanded into their run's template postings.
WITH p AS (
    SELECT d.run_id, d.draw_seq, t.seq, d.customer_id, t.transaction_type, t.amount, t.is_fraud,
           d.run_started + to_milliseconds(t.offset_ms) AS transaction_time
    FROM account_draws d JOIN posting_templates t ON d.template_id = t.template_id
)
SELECT * FROM p
