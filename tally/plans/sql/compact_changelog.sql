-- Each changelog topic compacted by message key, tombstones applied.
WITH c AS (SELECT DISTINCT * FROM balance_changelog WHERE msg_key IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY topic, msg_key
                                   ORDER BY src_offset DESC, src_partition DESC) AS rn FROM c)
SELECT topic, msg_key, src_partition, src_offset, customer_id, amount
FROM r WHERE rn = 1 AND NOT (customer_id IS NULL AND amount IS NULL)
