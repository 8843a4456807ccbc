SELECT block_number, block_hash, block_timestamp, miner
FROM fct_blocks ORDER BY block_number, block_hash LIMIT 5
