-- Runs of missing offsets inside each log partition.
WITH o AS (SELECT DISTINCT src_partition, src_offset FROM tx_log),
n AS (SELECT src_partition, src_offset,
             LEAD(src_offset) OVER (PARTITION BY src_partition ORDER BY src_offset) AS nxt FROM o)
SELECT src_partition, src_offset + 1 AS gap_start, nxt - 1 AS gap_end, nxt - src_offset - 1 AS missing
FROM n WHERE nxt - src_offset > 1
