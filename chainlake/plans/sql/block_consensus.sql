SELECT hash_t AS block_hash,
       nullif(json_extract_string(body, '$.nonce'), '') AS nonce,
       nullif(json_extract_string(body, '$.mixHash'), '') AS mix_hash,
       nullif(json_extract_string(body, '$.sha3Uncles'), '') AS sha3_uncles
FROM blk_f
