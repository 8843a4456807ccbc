SELECT tx_hash, to_address, coalesce(to_address IN (SELECT address FROM contracts), false) AS is_contract_call
FROM fct_transactions
