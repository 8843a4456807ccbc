SELECT object_key, nullif(json_extract_string(body, '$.transactionHash'), '') AS tx_hash,
       nullif(json_extract_string(body, '$.blockHash'), '') AS block_hash,
       coalesce(json_array_length(body, '$.logs'), 0)::BIGINT AS log_count,
       CASE WHEN contains(body, chr(10)) THEN 'indented' ELSE 'compact' END AS dialect
FROM rc
