-- Event time per position with invalid payload times repaired (fallback 9000 ms).
WITH o AS (SELECT DISTINCT src_partition, src_offset, transaction_time FROM tx_log)
SELECT src_partition, src_offset, transaction_time,
       COALESCE(CASE WHEN transaction_time >= 0 THEN transaction_time END,
                LAST_VALUE(CASE WHEN transaction_time >= 0 THEN transaction_time END IGNORE NULLS)
                    OVER (PARTITION BY src_partition ORDER BY src_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                9000) AS event_ms
FROM o
