WITH stg AS (
  SELECT nullif(json_extract_string(t.j, '$.hash'), '') AS tx_hash
  FROM blk_d b, unnest(json_extract(b.body, '$.transactions[*]')) AS t(j)
),
per_block AS (
  SELECT b.block_number FROM fct_blocks b
),
candidates AS (
  SELECT 'stg_transactions' AS model, 'tx_hash' AS column_name, tx_hash AS value FROM stg
  UNION ALL SELECT 'fct_blocks', 'block_hash', block_hash FROM fct_blocks
  UNION ALL SELECT 'fct_transactions', 'tx_hash', tx_hash FROM fct_transactions
  UNION ALL SELECT 'dim_block_details', 'block_hash', block_hash FROM dim_block_details
  UNION ALL SELECT 'dim_addresses', 'address', address FROM dim_addresses
  UNION ALL SELECT 'dim_transaction_receipts', 'tx_hash', tx_hash FROM dim_transaction_receipts
  UNION ALL SELECT 'blocks_metrics', 'block_number', CAST(block_number AS VARCHAR) FROM per_block
)
SELECT model, column_name, value, count(*) AS occurrences
FROM candidates WHERE value IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
