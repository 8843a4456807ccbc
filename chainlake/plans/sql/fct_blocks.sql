SELECT block_hash, parent_hash, block_number, block_timestamp, miner FROM fct_blocks
