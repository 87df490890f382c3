-- Log positions stored more than once.
WITH t AS (SELECT * FROM tx_log)
SELECT src_partition, src_offset, any_value(customer_id) AS customer_id, COUNT(*) AS copies
FROM t GROUP BY 1, 2 HAVING COUNT(*) >= 2
