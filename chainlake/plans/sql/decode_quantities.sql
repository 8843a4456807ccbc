WITH q AS (
  SELECT nullif(json_extract_string(t.j, '$.hash'), '') AS tx_hash,
         nullif(json_extract_string(t.j, '$.blockNumber'), '') AS block_number,
         nullif(json_extract_string(t.j, '$.value'), '') AS value,
         nullif(json_extract_string(t.j, '$.gas'), '') AS gas,
         nullif(json_extract_string(t.j, '$.gasPrice'), '') AS gas_price,
         nullif(json_extract_string(t.j, '$.nonce'), '') AS nonce,
         nullif(json_extract_string(t.j, '$.transactionIndex'), '') AS transaction_index,
         nullif(json_extract_string(t.j, '$.type'), '') AS tx_type,
         nullif(json_extract_string(t.j, '$.mint'), '') AS mint
  FROM blk_d b, unnest(json_extract(b.body, '$.transactions[*]')) AS t(j)
)
SELECT tx_hash,
  CASE WHEN regexp_full_match(block_number, '0[xX][0-9a-fA-F]+') THEN try_cast(block_number AS BIGINT) END AS block_number,
  CASE WHEN regexp_full_match(value, '0[xX][0-9a-fA-F]+')
            AND try_cast(value AS UHUGEINT) < CAST('100000000000000000000000000000000000000' AS UHUGEINT)
       THEN CAST(try_cast(value AS UHUGEINT) AS DECIMAL(38,0)) END AS value,
  CASE WHEN regexp_full_match(gas, '0[xX][0-9a-fA-F]+') THEN try_cast(gas AS BIGINT) END AS gas,
  CASE WHEN regexp_full_match(gas_price, '0[xX][0-9a-fA-F]+') THEN try_cast(gas_price AS BIGINT) END AS gas_price,
  CASE WHEN regexp_full_match(nonce, '0[xX][0-9a-fA-F]+') THEN try_cast(nonce AS BIGINT) END AS nonce,
  CASE WHEN regexp_full_match(transaction_index, '0[xX][0-9a-fA-F]+') THEN try_cast(transaction_index AS BIGINT) END AS transaction_index,
  CASE WHEN regexp_full_match(tx_type, '0[xX][0-9a-fA-F]+') THEN try_cast(tx_type AS BIGINT) END AS tx_type,
  CASE WHEN regexp_full_match(mint, '0[xX][0-9a-fA-F]+')
            AND try_cast(mint AS UHUGEINT) < CAST('100000000000000000000000000000000000000' AS UHUGEINT)
       THEN CAST(try_cast(mint AS UHUGEINT) AS DECIMAL(38,0)) END AS mint
FROM q
