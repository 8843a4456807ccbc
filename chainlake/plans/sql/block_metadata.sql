SELECT hash_t AS block_hash,
       nullif(json_extract_string(body, '$.logsBloom'), '') AS logs_bloom,
       nullif(json_extract_string(body, '$.extraData'), '') AS extra_data
FROM blk_f
