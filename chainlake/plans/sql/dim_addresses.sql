SELECT address, address_type, contract_code, first_seen, last_seen, total_transactions FROM dim_addresses
