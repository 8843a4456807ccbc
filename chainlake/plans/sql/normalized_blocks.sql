SELECT hash_t AS hash, parent_t AS parent_hash, number_v AS number,
       make_timestamp(ts_v * 1000000) AS timestamp, miner_t AS miner, gas_limit_v AS gas_limit,
       gas_used_v AS gas_used, base_fee_v AS base_fee_per_gas, size_v AS size, difficulty_v AS difficulty
FROM blk_d
