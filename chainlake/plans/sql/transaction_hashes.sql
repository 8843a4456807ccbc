SELECT tx_hash,
  CASE WHEN regexp_full_match(number_t, '0[xX][0-9a-fA-F]+') THEN try_cast(number_t AS BIGINT) END AS block_number,
  CASE WHEN regexp_full_match(index_t, '0[xX][0-9a-fA-F]+') THEN try_cast(index_t AS BIGINT) END AS transaction_index
FROM tx_t
