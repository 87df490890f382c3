-- Customers drawn more than once in one producer run.
WITH d AS (SELECT * FROM account_draws)
SELECT run_id, customer_id, COUNT(*) AS draws, MIN(draw_seq) AS first_seq
FROM d GROUP BY 1, 2 HAVING COUNT(*) >= 2
