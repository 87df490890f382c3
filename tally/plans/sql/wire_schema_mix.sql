-- Messages per arrival day and header schema id.
WITH w AS (
    SELECT log_time,
           CASE WHEN octet_length(msg_value) >= 5
                THEN ('0x' || substr(hex(msg_value), 3, 8))::BIGINT END AS u
    FROM wire_records
)
SELECT CAST(log_time AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS INTEGER) AS schema_id,
       COUNT(*) AS messages
FROM w GROUP BY 1, 2
