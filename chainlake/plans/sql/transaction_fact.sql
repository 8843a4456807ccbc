SELECT t.tx_hash AS transaction_hash_key, t.block_hash AS block_key, t.from_address AS from_account_key,
       t.to_address AS to_account_key, t.value AS transaction_value, t.gas_used, t.gas_price,
       CASE r.status WHEN '1' THEN 1 WHEN '0' THEN 0 END::INTEGER AS transaction_status
FROM fct_transactions t LEFT JOIN dim_transaction_receipts r ON t.tx_hash = r.tx_hash
