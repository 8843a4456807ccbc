WITH activity_keys AS (
  SELECT from_address AS address, CAST(tx_timestamp AS DATE) AS activity_date FROM fct_transactions
  UNION
  SELECT to_address, CAST(tx_timestamp AS DATE) FROM fct_transactions WHERE to_address IS NOT NULL
),
activity_types AS (
  SELECT d.address_type FROM activity_keys k LEFT JOIN dim_addresses d ON k.address = d.address
)
SELECT 'dim_addresses' AS model, 'address_type' AS column_name, address_type AS value, count(*) AS occurrences
FROM dim_addresses WHERE address_type IS NOT NULL AND address_type NOT IN ('contract', 'eoa') GROUP BY 3
UNION ALL
SELECT 'address_activity', 'address_type', address_type, count(*)
FROM activity_types WHERE address_type IS NOT NULL AND address_type NOT IN ('contract', 'eoa') GROUP BY 3
