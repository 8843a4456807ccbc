SELECT address, min(tx_timestamp) AS first_activity, max(tx_timestamp) AS last_activity
FROM (
  SELECT from_address AS address, tx_timestamp FROM fct_transactions
  UNION ALL
  SELECT to_address AS address, tx_timestamp FROM fct_transactions WHERE to_address IS NOT NULL
) WHERE address IS NOT NULL GROUP BY 1
