SELECT hash_t AS block_hash,
       nullif(json_extract_string(body, '$.receiptsRoot'), '') AS receipts_root,
       nullif(json_extract_string(body, '$.stateRoot'), '') AS state_root,
       nullif(json_extract_string(body, '$.transactionsRoot'), '') AS transactions_root
FROM blk_f
