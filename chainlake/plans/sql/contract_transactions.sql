SELECT tx_hash, from_address, to_address, value, tx_timestamp
FROM fct_transactions WHERE to_address IN (SELECT address FROM contracts)
