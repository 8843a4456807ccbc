WITH sent AS (
  SELECT from_address AS address, CAST(tx_timestamp AS DATE) AS activity_date, count(*) AS transactions_sent,
         sum(gas_used::DECIMAL(38,0) * gas_price::DECIMAL(38,0)) AS total_gas_spent, sum(value) AS total_eth_sent,
         count(*) FILTER (WHERE to_address IN (SELECT address FROM contracts)) AS contract_calls,
         count(DISTINCT to_address) AS unique_interactions
  FROM fct_transactions GROUP BY 1, 2
),
received AS (
  SELECT to_address AS address, CAST(tx_timestamp AS DATE) AS activity_date, count(*) AS transactions_received,
         sum(value) AS total_eth_received
  FROM fct_transactions WHERE to_address IS NOT NULL GROUP BY 1, 2
),
life AS (
  SELECT address, min(tx_timestamp) AS first_activity, max(tx_timestamp) AS last_activity
  FROM (
    SELECT from_address AS address, tx_timestamp FROM fct_transactions
    UNION ALL
    SELECT to_address AS address, tx_timestamp FROM fct_transactions WHERE to_address IS NOT NULL
  ) WHERE address IS NOT NULL GROUP BY 1
),
keys AS (
  SELECT address, activity_date FROM sent UNION SELECT address, activity_date FROM received
)
SELECT k.address, k.activity_date, a.address_type,
       coalesce(s.transactions_sent, 0) AS transactions_sent,
       coalesce(r.transactions_received, 0) AS transactions_received,
       coalesce(s.contract_calls, 0) AS contract_calls,
       coalesce(s.total_gas_spent, 0)::DECIMAL(38,0) AS total_gas_spent,
       coalesce(s.total_eth_sent, 0)::DECIMAL(38,0) AS total_eth_sent,
       coalesce(r.total_eth_received, 0)::DECIMAL(38,0) AS total_eth_received,
       coalesce(s.unique_interactions, 0) AS unique_interactions,
       l.first_activity, l.last_activity
FROM keys k
LEFT JOIN sent s ON k.address = s.address AND k.activity_date = s.activity_date
LEFT JOIN received r ON k.address = r.address AND k.activity_date = r.activity_date
LEFT JOIN life l ON k.address = l.address
LEFT JOIN dim_addresses a ON k.address = a.address
