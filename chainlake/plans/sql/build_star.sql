-- uses: transaction_fact, block_dim, account_dim
SELECT 'transaction_fact' AS child_table, 'block_key' AS key_column, 'block_dim' AS parent_table, count(*) AS child_rows,
  (SELECT count(*) FROM block_dim) AS parent_rows, count(*) FILTER (block_key IS NULL) AS null_keys,
  count(*) FILTER (block_key NOT IN (SELECT block_key FROM block_dim)) AS unresolved_keys FROM transaction_fact
UNION ALL SELECT 'transaction_fact', 'from_account_key', 'account_dim', count(*), (SELECT count(*) FROM account_dim),
  count(*) FILTER (from_account_key IS NULL), count(*) FILTER (from_account_key NOT IN (SELECT account_key FROM account_dim)) FROM transaction_fact
UNION ALL SELECT 'transaction_fact', 'to_account_key', 'account_dim', count(*), (SELECT count(*) FROM account_dim),
  count(*) FILTER (to_account_key IS NULL), count(*) FILTER (to_account_key NOT IN (SELECT account_key FROM account_dim)) FROM transaction_fact
UNION ALL SELECT 'block_dim', 'miner_account_key', 'account_dim', count(*), (SELECT count(*) FROM account_dim),
  count(*) FILTER (miner_account_key IS NULL), count(*) FILTER (miner_account_key NOT IN (SELECT account_key FROM account_dim)) FROM block_dim
