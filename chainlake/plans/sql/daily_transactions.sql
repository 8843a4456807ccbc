SELECT CAST(tx_timestamp AS DATE) AS metric_date,
       count(*) AS total_transactions,
       count(DISTINCT from_address) AS unique_senders,
       count(DISTINCT to_address) AS unique_receivers,
       count(DISTINCT from_address) + count(DISTINCT to_address) AS daily_active_addresses,
       coalesce(sum(gas_used), 0)::BIGINT AS total_gas_used,
       avg(gas_price)::DOUBLE AS avg_gas_price,
       coalesce(sum(value), 0)::DECIMAL(38,0) AS total_eth_volume
FROM fct_transactions GROUP BY 1
