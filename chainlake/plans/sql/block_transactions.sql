WITH per_block AS (
  SELECT t.block_hash, count(*) AS n,
         count(DISTINCT t.from_address) + count(DISTINCT t.to_address) AS addrs,
         sum(t.value) AS wei, avg(t.gas_price) AS price,
         count(*) FILTER (WHERE t.to_address IN (SELECT address FROM contracts)) AS calls
  FROM fct_transactions t GROUP BY 1
)
SELECT b.block_number, coalesce(p.n, 0) AS transaction_count, coalesce(p.addrs, 0) AS unique_addresses,
       coalesce(p.wei, 0)::DECIMAL(38,0) AS total_eth_transferred, p.price::DOUBLE AS avg_gas_price,
       coalesce(p.calls, 0) AS contract_calls
FROM fct_blocks b LEFT JOIN per_block p ON b.block_hash = p.block_hash
