SELECT b.block_hash AS block_key, b.parent_hash AS parent_block_hash, b.block_number,
       epoch(b.block_timestamp)::BIGINT AS block_timestamp, b.miner AS miner_account_key, d.gas_limit AS block_gas_limit
FROM fct_blocks b LEFT JOIN dim_block_details d ON b.block_hash = d.block_hash
