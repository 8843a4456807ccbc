SELECT to_address AS address, CAST(tx_timestamp AS DATE) AS activity_date, count(*) AS transactions_received,
       coalesce(sum(value), 0)::DECIMAL(38,0) AS total_eth_received
FROM fct_transactions WHERE to_address IS NOT NULL GROUP BY 1, 2
