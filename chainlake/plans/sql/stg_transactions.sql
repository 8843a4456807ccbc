SELECT nullif(json_extract_string(t.j, '$.hash'), '') AS tx_hash,
       nullif(json_extract_string(t.j, '$.blockHash'), '') AS block_hash,
       nullif(json_extract_string(t.j, '$.from'), '') AS from_address,
       nullif(json_extract_string(t.j, '$.to'), '') AS to_address,
       nullif(json_extract_string(t.j, '$.value'), '') AS value,
       nullif(json_extract_string(t.j, '$.gas'), '') AS gas,
       nullif(json_extract_string(t.j, '$.gasPrice'), '') AS gas_price,
       nullif(json_extract_string(t.j, '$.transactionIndex'), '') AS transaction_index,
       nullif(json_extract_string(t.j, '$.type'), '') AS tx_type,
       nullif(json_extract_string(t.j, '$.nonce'), '') AS nonce,
       nullif(json_extract_string(t.j, '$.input'), '') AS input_data,
       nullif(json_extract_string(t.j, '$.v'), '') AS v,
       nullif(json_extract_string(t.j, '$.r'), '') AS r,
       nullif(json_extract_string(t.j, '$.s'), '') AS s,
       b.ts_t AS raw_block_timestamp
FROM blk_d b, unnest(json_extract(b.body, '$.transactions[*]')) AS t(j)
