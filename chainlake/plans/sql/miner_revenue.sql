SELECT b.miner, CAST(b.block_timestamp AS DATE) AS revenue_date, count(DISTINCT b.block_hash) AS blocks,
  COALESCE(sum(t.gas_used::HUGEINT * r.effective_gas_price), 0)::DECIMAL(38,0) AS fees_paid,
  COALESCE(sum(t.gas_used::HUGEINT * least(r.effective_gas_price, COALESCE(d.base_fee_per_gas, 0))) FILTER (r.effective_gas_price IS NOT NULL), 0)::DECIMAL(38,0) AS fees_burnt,
  (fees_paid - fees_burnt)::DECIMAL(38,0) AS miner_tips,
  count(*) FILTER (t.tx_hash IS NOT NULL AND (t.gas_used IS NULL OR r.effective_gas_price IS NULL)) AS unpriced_transactions
FROM fct_blocks b JOIN dim_block_details d USING (block_hash)
LEFT JOIN fct_transactions t USING (block_hash) LEFT JOIN dim_transaction_receipts r ON r.tx_hash = t.tx_hash
GROUP BY ALL
