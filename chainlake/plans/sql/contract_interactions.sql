SELECT t.to_address AS contract_address, CAST(t.tx_timestamp AS DATE) AS usage_date,
       count(*) AS total_calls, count(DISTINCT t.from_address) AS unique_callers,
       count(*) FILTER (WHERE r.status = '0') AS failed_transactions,
       count(*) FILTER (WHERE r.status = '1') AS successful_transactions,
       coalesce(sum(t.value), 0)::DECIMAL(38,0) AS total_eth_received,
       sum(t.gas_used)::BIGINT AS total_gas_used
FROM fct_transactions t LEFT JOIN dim_transaction_receipts r ON t.tx_hash = r.tx_hash
WHERE t.to_address IN (SELECT address FROM contracts)
GROUP BY 1, 2
