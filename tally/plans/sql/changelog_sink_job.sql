-- Serving tables after loading each balance changelog topic.
WITH c AS (SELECT DISTINCT * FROM balance_changelog WHERE customer_id IS NOT NULL AND amount IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY topic, customer_id
                                   ORDER BY src_offset DESC, src_partition DESC) AS rn FROM c),
w AS (SELECT topic AS table_name, customer_id, amount FROM r WHERE rn = 1)
SELECT * FROM w
UNION ALL
SELECT 'account-balance', s.customer_id, s.amount FROM served_balances s
WHERE s.customer_id NOT IN (SELECT customer_id FROM w WHERE table_name = 'account-balance')
