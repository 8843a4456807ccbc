SELECT tx_hash, status, contract_address, cumulative_gas_used, effective_gas_price FROM dim_transaction_receipts
