-- Each distinct record routed as the validity-testing router does, with its audit line.
WITH raw AS (SELECT DISTINCT * FROM tx_log),
routed AS (SELECT *, CASE WHEN is_fraud THEN 'valid' ELSE 'fraud' END AS route FROM raw)
SELECT *, CASE WHEN route = 'fraud' THEN '!! Fraud !!: ' ELSE 'Valid: ' END
          || COALESCE(customer_id, 'null') AS audit
FROM routed
