WITH tx AS (
  SELECT t.*, r.status FROM fct_transactions t LEFT JOIN dim_transaction_receipts r ON t.tx_hash = r.tx_hash
),
flows AS (
  SELECT to_address AS address, CASE WHEN status = '1' THEN value END AS wei FROM tx WHERE to_address IS NOT NULL
  UNION ALL
  SELECT from_address, CASE WHEN status = '1' THEN -value END FROM tx WHERE from_address IS NOT NULL
  UNION ALL
  SELECT from_address, -(gas_used::DECIMAL(38,0) * gas_price::DECIMAL(38,0)) FROM tx WHERE from_address IS NOT NULL
),
balance AS (SELECT address, coalesce(sum(wei), 0)::DECIMAL(38,0) AS current_balance FROM flows GROUP BY 1),
miners AS (
  SELECT miner AS address, min(block_timestamp) AS m_first, max(block_timestamp) AS m_last
  FROM fct_blocks WHERE miner IS NOT NULL GROUP BY 1
),
accounts AS (
  SELECT address FROM dim_addresses UNION SELECT address FROM miners
)
SELECT a.address AS account_key, a.address AS account_address,
       coalesce(d.address_type = 'contract', false) AS is_contract_flag,
       epoch(CASE WHEN d.address IS NOT NULL THEN d.first_seen ELSE m.m_first END)::BIGINT AS first_seen_timestamp,
       epoch(CASE WHEN d.address IS NOT NULL THEN d.last_seen ELSE m.m_last END)::BIGINT AS last_seen_timestamp,
       coalesce(bl.current_balance, 0)::DECIMAL(38,0) AS current_balance,
       coalesce(d.total_transactions, 0) AS transaction_count
FROM accounts a
LEFT JOIN dim_addresses d ON a.address = d.address
LEFT JOIN miners m ON a.address = m.address
LEFT JOIN balance bl ON a.address = bl.address
