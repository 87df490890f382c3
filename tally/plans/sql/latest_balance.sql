-- Latest applied value per topic and customer of the balance changelog.
WITH c AS (SELECT DISTINCT * FROM balance_changelog WHERE customer_id IS NOT NULL AND amount IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY topic, customer_id
                                   ORDER BY src_offset DESC, src_partition DESC) AS rn FROM c)
SELECT topic, customer_id, amount, src_partition, src_offset, log_time FROM r WHERE rn = 1
