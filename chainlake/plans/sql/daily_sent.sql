SELECT from_address AS address, CAST(tx_timestamp AS DATE) AS activity_date, count(*) AS transactions_sent,
       coalesce(sum(gas_used::DECIMAL(38,0) * gas_price::DECIMAL(38,0)), 0)::DECIMAL(38,0) AS total_gas_spent,
       coalesce(sum(value), 0)::DECIMAL(38,0) AS total_eth_sent
FROM fct_transactions GROUP BY 1, 2
