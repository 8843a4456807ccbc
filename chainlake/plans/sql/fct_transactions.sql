SELECT tx_hash, block_hash, from_address, to_address, value, gas_used, gas_price,
       transaction_index, tx_timestamp, tx_type
FROM fct_transactions
