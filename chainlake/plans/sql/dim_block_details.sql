SELECT block_hash, gas_limit, gas_used, base_fee_per_gas, size, difficulty FROM dim_block_details
