-- Every record of the account-balance topic from its beginning.
WITH c AS (SELECT DISTINCT * FROM balance_changelog WHERE topic = 'account-balance')
SELECT src_partition, src_offset, log_time, msg_key, customer_id, amount FROM c
