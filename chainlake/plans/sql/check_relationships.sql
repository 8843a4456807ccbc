WITH orphans AS (
  SELECT 'fct_transactions' AS model, 'block_hash' AS column_name, block_hash AS value FROM fct_transactions
  WHERE block_hash IS NOT NULL AND block_hash NOT IN (SELECT block_hash FROM fct_blocks WHERE block_hash IS NOT NULL)
  UNION ALL
  SELECT 'dim_block_details', 'block_hash', block_hash FROM dim_block_details
  WHERE block_hash IS NOT NULL AND block_hash NOT IN (SELECT block_hash FROM fct_blocks WHERE block_hash IS NOT NULL)
  UNION ALL
  SELECT 'fct_log_events', 'tx_hash', tx_hash FROM fct_log_events
  WHERE tx_hash IS NOT NULL AND tx_hash NOT IN (SELECT tx_hash FROM fct_transactions WHERE tx_hash IS NOT NULL)
  UNION ALL
  SELECT 'dim_transaction_receipts', 'tx_hash', tx_hash FROM dim_transaction_receipts
  WHERE tx_hash IS NOT NULL AND tx_hash NOT IN (SELECT tx_hash FROM fct_transactions WHERE tx_hash IS NOT NULL)
)
SELECT model, column_name, value, count(*) AS occurrences FROM orphans GROUP BY 1, 2, 3
