-- Changelog records whose message key and value key disagree.
WITH c AS (SELECT DISTINCT topic, src_partition, src_offset, msg_key, customer_id FROM balance_changelog)
SELECT topic, src_partition, src_offset, msg_key, customer_id,
       CASE WHEN msg_key IS NULL AND customer_id IS NULL THEN 'both_missing'
            WHEN msg_key IS NULL THEN 'missing_key'
            WHEN customer_id IS NULL THEN 'missing_value_key'
            ELSE 'different' END AS problem
FROM c WHERE msg_key IS DISTINCT FROM customer_id OR msg_key IS NULL
