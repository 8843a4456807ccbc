SELECT address, tx_hash, tx_timestamp, value_in, value_out, fee,
  SUM(value_in - value_out - fee) OVER (
    PARTITION BY address ORDER BY tx_timestamp NULLS FIRST, transaction_index NULLS FIRST, tx_hash NULLS FIRST
    ROWS UNBOUNDED PRECEDING
  ) AS balance_after
FROM (
  SELECT a.address, t.tx_hash, t.tx_timestamp, t.transaction_index,
    CASE WHEN r.status = '1' AND t.to_address = a.address THEN COALESCE(t.value, 0) ELSE 0 END AS value_in,
    CASE WHEN r.status = '1' AND t.from_address = a.address THEN COALESCE(t.value, 0) ELSE 0 END AS value_out,
    CASE WHEN t.from_address = a.address THEN COALESCE(t.gas_used::HUGEINT * t.gas_price, 0) ELSE 0 END AS fee
  FROM fct_transactions t
  JOIN (
    SELECT tx_hash, from_address AS address FROM fct_transactions
    UNION
    SELECT tx_hash, to_address FROM fct_transactions
  ) a ON a.tx_hash = t.tx_hash AND a.address IS NOT NULL
  LEFT JOIN dim_transaction_receipts r ON r.tx_hash = t.tx_hash
)
