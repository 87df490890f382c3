-- Every stored row of the transaction log.
WITH t AS (SELECT * FROM tx_log)
SELECT * FROM t
